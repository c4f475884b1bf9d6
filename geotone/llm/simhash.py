"""Near-duplicate documents by SimHash fingerprints and pigeonhole blocks.

A fingerprint has 64 bits; a bit is set when it is set in over half of the
hashes of the document's word shingles. Fingerprints that differ in at most
``max_bits`` bits link. To find them, the bits are cut into ``blocks`` blocks:
two such fingerprints agree on at least ``blocks - max_bits`` whole blocks, so
joining on every choice of that many blocks meets every pair, and the exact
distance is then checked. More blocks mean longer keys (fewer chance meetings,
for larger corpora) and more copies of each fingerprint.

Only distinct fingerprints are joined, so thousands of copies cost one row.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotone.functions.joins import bounded_broadcast
from geotone.llm.components import component_roots
from geotone.llm.words import ascii_lower_words

SHINGLE_SEED = 42


def simhash(text: str | None, shingle_words: int) -> int:
    """Fingerprint of one text as a signed 64-bit integer (0 without words)."""
    words = ascii_lower_words(text)
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    digests = b"".join([xxhash.xxh64_digest(s, SHINGLE_SEED) for s in shingles])
    bits = np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1)
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(bits)
    return int(np.packbits(majority).view(">i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = 3) -> DataFrame:
    """``doc_id, fingerprint`` (bigint) of every document, whole texts."""
    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return docs.select(F.col(id_col).alias("doc_id"), fingerprint(F.col(text_col)).alias("fingerprint"))


def block_masks(max_bits: int, blocks: int) -> list[int]:
    """Signed 64-bit masks, one per choice of ``blocks - max_bits`` blocks."""
    if not max_bits < blocks <= 64:
        raise ValueError("blocks must exceed max_bits and be 64 at most")
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = []
    for chosen in combinations(range(blocks), blocks - max_bits):
        mask = sum((1 << edges[i + 1]) - (1 << edges[i]) for i in chosen)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    return masks


def linked_fingerprints(distinct: DataFrame, max_bits: int = 3, blocks: int = 5) -> DataFrame:
    """Pairs of rows of ``distinct(fingerprint, node)`` within ``max_bits`` bits,
    as links ``a, b`` between their nodes."""
    keys = F.array(*[F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
                     for i, m in enumerate(block_masks(max_bits, blocks))])
    keyed = distinct.select("fingerprint", "node", F.explode(keys).alias("key")).select("fingerprint", "node", "key.*")
    other = keyed.select("choice", "bits", F.col("fingerprint").alias("fingerprint2"), F.col("node").alias("node2"))
    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("fingerprint2")))
    return (keyed.join(other, ["choice", "bits"])
            .where((F.col("fingerprint") < F.col("fingerprint2")) & (distance <= max_bits))
            .select(F.col("node").alias("a"), F.col("node2").alias("b")))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                    max_bits: int = 3, blocks: int = 5) -> DataFrame:
    """``doc_id, fingerprint, component_id`` per row of ``docs``.

    ``component_id`` is the least id reachable through links, the row's own
    included. Texts that are NULL, empty or blank have fingerprint 0 and link
    like any other; repeated rows repeat in the result; rows that share an id
    count as one document; a NULL id gets a component only through
    others; an empty table gives an empty result. Other columns are not read.
    """
    prints = fingerprints(docs, id_col, text_col, shingle_words).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    roots = component_roots(linked_fingerprints(distinct, max_bits, blocks))
    components = (distinct.join(roots, "node", "left")
                  .select("fingerprint", F.coalesce("root", "node").alias("component_id")))
    return prints.join(components, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **how: int) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the least id.

    Of rows that share an id one stays. Rows with a NULL id have no name to
    be dropped by and all stay.
    """
    found = near_duplicates(docs, id_col, text_col, **how).where("doc_id is not null").checkpoint()
    dropped = found.where("doc_id <> component_id").select(F.col("doc_id").alias(id_col)).distinct()
    kept = docs.join(bounded_broadcast(dropped), id_col, "left_anti")
    repeated = found.groupBy("doc_id").count().where("count > 1").select(F.col("doc_id").alias(id_col))
    if repeated.isEmpty():
        return kept.select(*docs.columns)
    return (kept.join(bounded_broadcast(repeated), id_col, "left_anti")
            .unionByName(kept.join(bounded_broadcast(repeated), id_col, "left_semi").dropDuplicates([id_col]))
            .select(*docs.columns))
