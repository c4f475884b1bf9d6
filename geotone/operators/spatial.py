"""Point-in-polygon join on a grid of cells.

Spark has no spatial predicate, so the join is composed from built-in
operations:

1. Every shape is exploded into parts, rings and edges.
2. Each part's bounding box is cut into square cells of ``cell_deg`` degrees.
   A cell that no edge passes through is uniformly inside or outside the part;
   its status is decided once, from the cell centre. Outside cells are dropped.
3. A cell that an edge passes through keeps, per ring, the edges that a ray
   cast east from a point of the cell could cross (edges in the cell's
   latitude band that reach the cell's western side or further east).
4. Cells are grouped into one index row per cell key, so points join it
   many-to-one on ``(floor(lon / cell_deg), floor(lat / cell_deg))``: a
   broadcast hash join that neither shuffles nor multiplies the points.
5. Per point, an even-odd ray test decides each ring; a point on any edge or
   vertex of a shape (exact comparison of the doubles) is not inside it.

The index depends only on the boundaries (a small, fixed table), never on the
points; its size is measured before it is broadcast.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_CELL_DEG = 1.0
# Largest index, in estimated bytes, that is shipped to every executor.
MAX_BROADCAST_BYTES = 256 * 1024 * 1024
_EDGE_BYTES = 48

HIT_TYPE = "array<struct<shape_id:bigint,country_code:string>>"


def _cell(v: Column, cell_deg: float) -> Column:
    return F.floor(v / F.lit(cell_deg)).cast("long")


def shape_edges(shapes: DataFrame) -> DataFrame:
    """One row per ring edge: ``shape_id, part_no, ring_no, x1, y1, x2, y2``.

    An unclosed ring is closed by an edge from its last vertex to its first.
    """
    parts = shapes.select("shape_id", F.posexplode("parts").alias("part_no", "rings"))
    rings = parts.select("shape_id", "part_no", F.posexplode("rings").alias("ring_no", "ring"))
    ring = F.col("ring")
    closed = F.when(F.element_at(ring, 1) != F.element_at(ring, -1),
                    F.concat(ring, F.array(F.element_at(ring, 1)))).otherwise(ring)
    rings = rings.withColumn("ring", closed).where(F.size("ring") >= 2)
    edge_list = F.transform(
        F.sequence(F.lit(1), F.size("ring") - 1),
        lambda i: F.struct(
            F.element_at(F.element_at(ring, i), 1).alias("x1"),
            F.element_at(F.element_at(ring, i), 2).alias("y1"),
            F.element_at(F.element_at(ring, i + 1), 1).alias("x2"),
            F.element_at(F.element_at(ring, i + 1), 2).alias("y2")))
    return (rings.select("shape_id", "part_no", "ring_no", F.explode(edge_list).alias("e"))
            .select("shape_id", "part_no", "ring_no", "e.*")
            .dropna(subset=["x1", "y1", "x2", "y2"]))


def _edge_struct() -> Column:
    return F.struct("x1", "y1", "x2", "y2")


def _cross(e, px: Column, py: Column) -> Column:
    return (e["x2"] - e["x1"]) * (py - e["y1"]) - (e["y2"] - e["y1"]) * (px - e["x1"])


def _crosses_east_ray(e, px: Column, py: Column) -> Column:
    # The edge straddles the point's latitude (half-open at the top vertex) and
    # meets it east of the point. The cross product's sign tells which side the
    # point is on without dividing.
    straddles = (e["y1"] > py) != (e["y2"] > py)
    return straddles & ((_cross(e, px, py) > 0) == (e["y2"] > e["y1"]))


def _on_segment(e, px: Column, py: Column) -> Column:
    return ((_cross(e, px, py) == 0)
            & (px >= F.least(e["x1"], e["x2"])) & (px <= F.greatest(e["x1"], e["x2"]))
            & (py >= F.least(e["y1"], e["y2"])) & (py <= F.greatest(e["y1"], e["y2"])))


def _ring_contains(edges: Column, px: Column, py: Column) -> Column:
    return (F.size(F.filter(edges, lambda e: _crosses_east_ray(e, px, py))) % 2) == 1


def _part_contains(part, px: Column, py: Column) -> Column:
    return (_ring_contains(part["outer"], px, py)
            & ~F.exists(part["holes"], lambda h: _ring_contains(h, px, py)))


def build_cell_index(shapes: DataFrame, cell_deg: float = DEFAULT_CELL_DEG) -> DataFrame:
    """Grid index of shapes: one row per cell, ``cell_x, cell_y, shapes``.

    ``shapes`` holds the shapes with a part touching or covering the cell, each
    as ``shape_id, country_code, valid, covers`` (a part covers the whole cell),
    ``parts`` (per touching part: east-ray ``outer`` edges and ``holes`` edge
    lists) and ``near`` (edges passing through the cell, for the on-edge test).

    Input: ``shape_id, country_code, valid, parts``.
    """
    c = float(cell_deg)
    edges = shape_edges(shapes).select(
        "shape_id", "part_no", "ring_no", "x1", "y1", "x2", "y2",
        _cell(F.least("x1", "x2"), c).alias("ex0"), _cell(F.greatest("x1", "x2"), c).alias("ex1"),
        _cell(F.least("y1", "y2"), c).alias("ey0"), _cell(F.greatest("y1", "y2"), c).alias("ey1"))

    boxes = edges.groupBy("shape_id", "part_no").agg(
        F.min("ex0").alias("cx0"), F.max("ex1").alias("cx1"),
        F.min("ey0").alias("cy0"), F.max("ey1").alias("cy1"))
    part_cells = boxes.select(
        "shape_id", "part_no",
        F.explode(F.sequence("cx0", "cx1")).alias("cell_x"), "cy0", "cy1").select(
        "shape_id", "part_no", "cell_x", F.explode(F.sequence("cy0", "cy1")).alias("cell_y"))

    # Edges passing through a cell (by their bounding box, a safe superset).
    touching = (edges.select("shape_id", "part_no", "ex0", "ex1", "ey1", _edge_struct().alias("e"),
                             F.explode(F.sequence("ey0", "ey1")).alias("cell_y"))
                .select("shape_id", "part_no", "cell_y", "e",
                        F.explode(F.sequence("ex0", "ex1")).alias("cell_x")))
    touched_parts = touching.select("shape_id", "part_no", "cell_x", "cell_y").distinct() \
        .withColumn("touched", F.lit(True))
    near = touching.groupBy("shape_id", "cell_x", "cell_y").agg(F.collect_list("e").alias("near"))

    # Edges an east ray from the cell can cross: same latitude band, reaching the cell or east of it.
    band = edges.select("shape_id", "part_no", "ring_no", "ex1", _edge_struct().alias("e"),
                        F.explode(F.sequence("ey0", "ey1")).alias("cell_y"))
    east = (part_cells.join(band, ["shape_id", "part_no", "cell_y"])
            .where(F.col("ex1") >= F.col("cell_x")))
    rings = east.groupBy("shape_id", "part_no", "cell_x", "cell_y", "ring_no") \
        .agg(F.collect_list("e").alias("edges"))
    ring_list = F.collect_list(F.struct("ring_no", "edges"))
    parts = rings.groupBy("shape_id", "part_no", "cell_x", "cell_y").agg(ring_list.alias("rl"))
    empty_edges = F.array().cast("array<struct<x1:double,y1:double,x2:double,y2:double>>")
    parts = parts.select(
        "shape_id", "part_no", "cell_x", "cell_y",
        F.struct(
            F.coalesce(F.element_at(F.transform(F.filter("rl", lambda r: r["ring_no"] == 0),
                                                lambda r: r["edges"]), 1), empty_edges).alias("outer"),
            F.transform(F.filter("rl", lambda r: r["ring_no"] > 0), lambda r: r["edges"]).alias("holes"),
        ).alias("part"))

    centre_x = (F.col("cell_x") + F.lit(0.5)) * F.lit(c)
    centre_y = (F.col("cell_y") + F.lit(0.5)) * F.lit(c)
    parts = (parts.join(touched_parts, ["shape_id", "part_no", "cell_x", "cell_y"], "left")
             .withColumn("touched", F.coalesce("touched", F.lit(False))))
    parts = parts.withColumn(
        "covers", ~F.col("touched") & _part_contains(F.col("part"), centre_x, centre_y))
    parts = parts.where(F.col("touched") | F.col("covers"))

    per_shape = parts.groupBy("shape_id", "cell_x", "cell_y").agg(
        F.max(F.col("covers").cast("int")).alias("covers"),
        F.collect_list(F.when(F.col("touched"), F.col("part"))).alias("parts"))
    per_shape = (per_shape.join(near, ["shape_id", "cell_x", "cell_y"], "left")
                 .withColumn("near", F.coalesce("near", empty_edges)))
    labels = shapes.select("shape_id", "country_code", "valid")
    per_shape = per_shape.join(F.broadcast(labels), "shape_id")
    entry = F.struct("shape_id", "country_code", "valid",
                     (F.col("covers") == 1).alias("covers"), "parts", "near")
    return per_shape.groupBy("cell_x", "cell_y").agg(F.collect_list(entry).alias("shapes"))


def index_bytes(index: DataFrame) -> int:
    """Estimated in-memory size of a cell index, from its edge references."""
    per_row = F.aggregate(
        "shapes", F.lit(0).cast("long"),
        lambda acc, s: acc + F.size(s["near"]) + F.aggregate(
            s["parts"], F.lit(0).cast("long"),
            lambda a, p: a + F.size(p["outer"]) + F.aggregate(
                p["holes"], F.lit(0).cast("long"), lambda b, h: b + F.size(h))))
    row = index.agg(F.count(F.lit(1)).alias("n"), F.sum(per_row).alias("edges")).first()
    return int(row["n"] or 0) * 64 + int(row["edges"] or 0) * _EDGE_BYTES


def prepare_index(shapes: DataFrame, cell_deg: float = DEFAULT_CELL_DEG,
                  max_broadcast_bytes: int = MAX_BROADCAST_BYTES) -> tuple[DataFrame, bool]:
    """Build and size the index; returns it and whether to broadcast it.

    The index is persisted so the size check and the join compute it once; a
    lost executor's blocks are rebuilt from the (small) boundary table.
    """
    index = build_cell_index(shapes, cell_deg).persist(StorageLevel.MEMORY_AND_DISK)
    return index, index_bytes(index) <= max_broadcast_bytes


def classify_points(points: DataFrame, index: DataFrame, broadcast: bool = True,
                    cell_deg: float = DEFAULT_CELL_DEG, x: str = "lon", y: str = "lat") -> DataFrame:
    """Adds ``hits`` (valid-coded shapes strictly containing the point),
    ``on_valid_edge`` and ``in_invalid_shape`` to every point row.

    Rows with a NULL coordinate get no hits.
    """
    px, py = F.col(x), F.col(y)
    keyed = points.withColumn("cell_x", _cell(px, cell_deg)).withColumn("cell_y", _cell(py, cell_deg))
    side = F.broadcast(index) if broadcast else index
    joined = keyed.join(side, ["cell_x", "cell_y"], "left")
    status = F.transform(
        F.coalesce(F.col("shapes"), F.array().cast(index.schema["shapes"].dataType)),
        lambda s: F.struct(
            s["shape_id"].alias("shape_id"), s["country_code"].alias("country_code"),
            s["valid"].alias("valid"),
            F.exists(s["near"], lambda e: _on_segment(e, px, py)).alias("on_edge"),
            (s["covers"] | F.exists(s["parts"], lambda p: _part_contains(p, px, py))).alias("inside")))
    joined = joined.withColumn("_status", status)
    st = F.col("_status")
    hits = F.transform(F.filter(st, lambda t: t["valid"] & t["inside"] & ~t["on_edge"]),
                       lambda t: F.struct(t["shape_id"].alias("shape_id"),
                                          t["country_code"].alias("country_code")))
    return (joined.withColumn("hits", hits)
            .withColumn("on_valid_edge", F.exists(st, lambda t: t["valid"] & t["on_edge"]))
            .withColumn("in_invalid_shape",
                        F.exists(st, lambda t: ~t["valid"] & t["inside"] & ~t["on_edge"]))
            .drop("cell_x", "cell_y", "shapes", "_status"))


def locate_events(classified: DataFrame) -> DataFrame:
    """One row per (record, strictly containing valid-coded shape).

    ``explode_outer`` plus a NULL filter, because a plain ``explode`` makes the
    optimizer add a ``size(hits) > 0`` filter that evaluates the spatial test
    a second time.
    """
    return (classified.select("*", F.explode_outer("hits").alias("hit")).where(F.col("hit").isNotNull())
            .select("*", F.col("hit.shape_id").alias("shape_id"),
                    F.col("hit.country_code").alias("country_code"))
            .drop("hit", "hits"))


def spatial_join(points: DataFrame, shapes: DataFrame, cell_deg: float = DEFAULT_CELL_DEG,
                 x: str = "lon", y: str = "lat") -> DataFrame:
    """Every point row joined to each valid-coded shape strictly containing it
    (adds ``shape_id`` and ``country_code``).

    ``shapes`` has ``shape_id, country_code, valid, parts`` (as from
    ``parse_shapes``).
    """
    index, broadcast = prepare_index(shapes, cell_deg)
    return locate_events(classify_points(points, index, broadcast, cell_deg, x, y)).drop(
        "on_valid_edge", "in_invalid_shape")
