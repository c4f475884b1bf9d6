"""Point-in-polygon join: hand-worked edge cases and a brute-force check."""

import json

import pytest
from pyspark.sql import functions as F

from geotone.operators import spatial
from geotone.operators.records import clean_conflict_events, feed_records, parse_event_lines
from geotone.sources.boundaries import parse_shapes
from geotone.sources.tables import read_table

SQUARE_WITH_HOLE = {"type": "Polygon", "coordinates": [
    [[0, 0], [10, 0], [10, 10], [0, 10], [0, 0]],
    [[3, 5], [5, 7], [7, 5], [5, 3], [3, 5]]]}
TWO_PARTS = {"type": "MultiPolygon", "coordinates": [
    [[[20, 0], [22, 0], [22, 2], [20, 2], [20, 0]]],
    [[[-30, -30], [-25, -30], [-25, -25], [-30, -25], [-30, -30]]]]}
CONCAVE = {"type": "Polygon", "coordinates": [
    [[40, 0], [50, 0], [50, 10], [45, 3], [40, 10], [40, 0]]]}
OVERLAP = {"type": "Polygon", "coordinates": [[[8, 8], [12, 8], [12, 12], [8, 12], [8, 8]]]}


def shapes(spark):
    rows = [(1, "Square", "AA", json.dumps(SQUARE_WITH_HOLE)), (2, "Parts", "AB", json.dumps(TWO_PARTS)),
            (3, "Concave", "AC", json.dumps(CONCAVE)), (4, "Overlap", "AD", json.dumps(OVERLAP)),
            (5, "Bad code", "-99", json.dumps({"type": "Polygon", "coordinates": [
                [[60, 0], [62, 0], [62, 2], [60, 2], [60, 0]]]}))]
    return parse_shapes(spark.createDataFrame(rows, "shape_id bigint, country string, iso string, geometry string"))


CASES = [
    # (lon, lat, expected shape ids, on a valid edge, inside a bad-coded shape)
    (1.0, 1.0, [1], False, False),
    (0.0, 5.0, [], True, False),        # on an edge
    (0.0, 0.0, [], True, False),        # on a vertex
    (10.0, 10.0, [4], True, False),     # a vertex of one shape, inside another
    (5.0, 5.0, [], False, False),       # in the hole
    (4.0, 6.0, [], True, False),        # on the hole's edge
    (4.0, 5.0, [], False, False),       # in the hole, off its centre
    (5.0, 3.0, [], True, False),        # on a hole vertex
    (21.0, 1.0, [2], False, False),     # first part
    (-27.5, -27.5, [2], False, False),  # second part, negative coordinates
    (45.0, 5.0, [], False, False),      # in the notch of the concave shape
    (42.0, 3.0, [3], False, False),     # level with a vertex
    (9.0, 9.0, [1, 4], False, False),   # in two countries
    (61.0, 1.0, [], False, True),       # only in a badly coded shape
    (100.0, 50.0, [], False, False),    # at sea
]


@pytest.mark.parametrize("cell", [1.0, 0.5, 3.0])
def test_edge_cases(spark, cell):
    index, bc = spatial.prepare_index(shapes(spark), cell)
    pts = spark.createDataFrame([(i, x, y) for i, (x, y, *_rest) in enumerate(CASES)], "id int, lon double, lat double")
    got = {r.id: r for r in spatial.classify_points(pts, index, bc, cell).collect()}
    for i, (x, y, ids, edge, invalid) in enumerate(CASES):
        r = got[i]
        assert sorted(h.shape_id for h in r.hits) == ids, (x, y)
        assert r.on_valid_edge == edge, (x, y)
        assert r.in_invalid_shape == invalid, (x, y)


def _ring_inside(px, py, ring):
    inside = False
    for (x1, y1), (x2, y2) in zip(ring[:-1], ring[1:]):
        if (y1 > py) != (y2 > py) and px < x1 + (py - y1) * (x2 - x1) / (y2 - y1):
            inside = not inside
    return inside


def _on_edge(px, py, parts):
    for part in parts:
        for ring in part:
            for (x1, y1), (x2, y2) in zip(ring[:-1], ring[1:]):
                if ((x2 - x1) * (py - y1) - (y2 - y1) * (px - x1) == 0
                        and min(x1, x2) <= px <= max(x1, x2) and min(y1, y2) <= py <= max(y1, y2)):
                    return True
    return False


def test_feed_points_match_brute_force(spark, sf001):
    parsed = parse_shapes(read_table(spark, sf001, "country_shapes"))
    index, bc = spatial.prepare_index(parsed)
    clean = clean_conflict_events(parse_event_lines(feed_records(read_table(spark, sf001, "event_lines"))))
    got = spatial.classify_points(clean, index, bc).select(
        "lon", "lat", F.col("hits.shape_id").alias("ids")).collect()
    all_shapes = [(r.shape_id, r.valid, r.parts) for r in parsed.collect()]
    assert got
    for r in got:
        expect = sorted(sid for sid, valid, parts in all_shapes
                        if valid and not _on_edge(r.lon, r.lat, parts)
                        and any(_ring_inside(r.lon, r.lat, p[0])
                                and not any(_ring_inside(r.lon, r.lat, h) for h in p[1:]) for p in parts))
        assert sorted(r.ids) == expect, (r.lon, r.lat)


def test_join_is_broadcast_hash_without_python(spark):
    index, bc = spatial.prepare_index(shapes(spark))
    pts = spark.range(10).select(F.col("id").cast("double").alias("lon"), F.lit(1.0).alias("lat"))
    plan = spatial.classify_points(pts, index, bc)._jdf.queryExecution().executedPlan().toString()
    assert bc and "BroadcastHashJoin" in plan
    assert "NestedLoop" not in plan and "Cartesian" not in plan and "Python" not in plan


def test_geojson_file_round_trip(spark, tmp_path):
    from geotone.sources.boundaries import read_geojson_features, scan_boundaries
    features = [{"type": "Feature", "properties": {"COUNTRY": "Square", "ISO": "AA"}, "geometry": SQUARE_WITH_HOLE},
                {"type": "Feature", "properties": {"COUNTRY": "Parts", "ISO": "ab"}, "geometry": TWO_PARTS},
                {"type": "Feature", "properties": {"COUNTRY": "Concave", "ISO": None}, "geometry": CONCAVE}]
    path = tmp_path / "countries.geojson"
    path.write_text(json.dumps({"type": "FeatureCollection", "features": features}, indent=2))
    shapes = read_geojson_features(spark, str(path))
    assert [r.iso for r in shapes.orderBy("shape_id").collect()] == ["AA", "ab", None]
    valid = scan_boundaries(shapes).collect()
    assert [(r.shape_id, r.country_code, r.country_name) for r in valid] == [(1, "AA", "Square")]
    assert valid[0].parts == [SQUARE_WITH_HOLE["coordinates"]]
