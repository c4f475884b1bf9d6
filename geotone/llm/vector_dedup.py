"""Near-duplicate vectors by sorted projection passes.

Each pass gives every vector the signs of its projections on random directions,
read as one long bit string, and sorts the vectors by label and that string: close
vectors share a long prefix and end up near each other. Each vector is compared with
the next few in the order, and pairs with a high enough cosine link. The union of the
links of all passes gives components. Within a component, all vectors are then
compared in square blocks, so links between members are counted in full even
where thousands of near copies outgrow the window.

Identical vectors are compared once and counted by number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotone.functions.numbering import number_rows
from geotone.llm.components import component_roots

BITS = 60
BLOCK_ROWS = 2048
TILE_ROWS = 1024


def unit_rows(vectors: pd.Series) -> np.ndarray:
    """The vectors as rows of length one, in double precision."""
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def comparable(vectors: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """``vec_id, label, vector`` with a NULL vector wherever it can link with nothing:
    a NULL label, a NULL, empty or zero vector, or a component that is NULL or not finite."""
    v = F.col(vector_col)
    usable = (F.col(label_col).isNotNull() & (F.size(v) > 0) & F.exists(v, lambda x: x != 0)
              & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    return vectors.select(F.col(id_col).alias("vec_id"), F.col(label_col).alias("label"), F.when(usable, v).alias("vector"))


def windowed_links(vectors: DataFrame, least_cosine: float, passes: int, window: int, seed: int) -> DataFrame:
    """Links ``a, b`` between nodes of ``vectors(node, label, vector)`` found in the sorted passes.

    Vectors of a pass are cut into blocks of ``BLOCK_ROWS`` in sorted order; the first
    ``window`` of each block also close the block before, so no neighbours are parted.
    """
    def codes(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for size, part in frame.groupby(frame["vector"].map(len)):
                unit = unit_rows(part["vector"])
                for p in range(passes):
                    directions = np.random.default_rng([seed, p, size]).standard_normal((size, BITS))
                    code = (unit @ directions > 0) @ (1 << np.arange(BITS, dtype=np.int64)[::-1])
                    yield part.assign(pass_no=p, size=size, code=code)

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("seq")
        node = block["node"].to_numpy()
        found = []
        for _, same in block.groupby(["pass_no", "label", "size"], sort=False).indices.items():
            unit, ids = unit_rows(block["vector"].iloc[same]), node[same]
            for step in range(1, min(window, len(ids) - 1) + 1):
                near = np.flatnonzero(np.einsum("ij,ij->i", unit[:-step], unit[step:]) >= least_cosine)
                found.append(np.stack([ids[near], ids[near + step]], axis=1))
        return pd.DataFrame(np.concatenate(found) if found else np.empty((0, 2), np.int64), columns=["a", "b"])

    kinds = dict(vectors.dtypes)
    coded = vectors.mapInPandas(codes, f"node long, label {kinds['label']}, vector {kinds['vector']}, pass_no int, size int, code long")
    placed = number_rows(coded, ["pass_no", "label", "size", "code", "node"])
    block = F.floor((F.col("seq") - 1) / BLOCK_ROWS)
    closes = F.when((F.col("seq") - 1) % BLOCK_ROWS < window, F.array(block, block - 1)).otherwise(F.array(block))
    return placed.withColumn("block", F.explode(closes)).groupBy("block").applyInPandas(compare, "a long, b long").distinct()


def count_links(members: DataFrame, least_cosine: float) -> DataFrame:
    """``node, links``: how many vectors of its component each node links with, from
    ``members(node, root, label, vector, copies)``. Components are cut into tiles of
    ``TILE_ROWS``, and each pair of tiles is compared in one task; no pairs are written."""
    tiled = number_rows(members, ["root", "node"]).withColumn("tile", F.floor(F.col("seq") / TILE_ROWS)).drop("seq")
    spread = tiled.groupBy("root").agg(F.min("tile").alias("low"), F.max("tile").alias("high"))
    paired = (tiled.join(spread, "root").withColumn("other", F.explode(F.sequence("low", "high")))
              .withColumn("t1", F.least("tile", "other")).withColumn("t2", F.greatest("tile", "other")))

    def tally(pair: pd.DataFrame) -> pd.DataFrame:
        unit, copies, tile = unit_rows(pair["vector"]), pair["copies"].to_numpy(), pair["tile"].to_numpy()
        linked = unit @ unit.T >= least_cosine
        np.fill_diagonal(linked, False)
        if pair["t1"].iloc[0] != pair["t2"].iloc[0]:
            linked &= tile[:, None] != tile[None, :]
        return pd.DataFrame({"node": pair["node"], "links": linked @ copies})

    # Spark would keep the rows dealt by root alone, which leaves a large component's tiles to one task.
    return (paired.repartition("root", "t1", "t2").groupBy("root", "t1", "t2").applyInPandas(tally, "node long, links long")
            .groupBy("node").agg(F.sum("links").alias("links")))


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           label_col: str = "label", least_cosine: float = 0.98, passes: int = 10,
                           window: int = 48, seed: int = 0) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` per row of ``vectors``.

    Vectors link when their labels are equal and their cosine is at least
    ``least_cosine``. Vectors that can link with nothing (see ``comparable``) and
    vectors of different lengths stay apart. Repeated rows link with each other; an empty
    table gives an empty result. More ``passes`` or a wider ``window`` find rarer
    neighbours: a pair is missed only if no pass sorts it, or a chain between its ends, close.
    """
    # Two independent 64-bit hashes stand for a vector's content.
    content = [F.xxhash64(F.lit(i), "vector").alias(f"k{i}") for i in range(2)]
    rows = comparable(vectors, id_col, vector_col, label_col)
    keyed = rows.where("vector is not null").select("vec_id", "label", "vector", *content)
    classes = (keyed.groupBy("label", "k0", "k1")
               .agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector"))
               .checkpoint())
    links = windowed_links(classes.select("node", "label", "vector"), least_cosine, passes, window, seed)
    roots = component_roots(links).checkpoint()
    rooted = roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())
    members = classes.join(rooted, "node")
    counted = rooted.join(count_links(members.select("node", "root", "vector", "copies"), least_cosine), "node", "left")
    known = (classes.join(counted, "node", "left")
             .select("label", "k0", "k1", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("root", "node").alias("component_id")))
    return (rows.select("vec_id", "label", *[F.when(F.col("vector").isNotNull(), c).alias(f"k{i}") for i, c in enumerate(content)])
            .join(known, ["label", "k0", "k1"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("component_id") == F.col("vec_id")))
