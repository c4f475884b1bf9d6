"""Mixing document sources to target weights with a low-discrepancy schedule.

Every source's documents are shuffled into one cyclic stream of words and cut
into equal blocks. The mix is a sequence of slots: slot ``i`` sits at the point
``frac(i / golden ratio)``, which the cumulative target shares map to a source,
so every stretch of the mix, not just the whole, has the wanted proportions. The
n-th slot of a source takes the n-th block of its stream. The last slot of a
source takes only what is left of its target, and sources that rounding left
short get their missing slots at the end, so targets are met to the word.

Running totals are taken in two levels (totals of bounded buckets, then within
a bucket), so a source holding most rows is spread over many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geotone.functions.joins import bounded_broadcast
from geotone.llm.words import word_count

GOLDEN = (math.sqrt(5) - 1) / 2
LOW_SLOTS = 1 << 20
CELLS = 1024
BUCKET_ROWS = 20_000


def source_targets(sizes: DataFrame, weights: Sequence[float], max_epochs: int) -> DataFrame:
    """``source, source_no, source_size, target, quota, low, high`` per source.

    Sources take the weights in turn, by code point with NULL last. Targets
    share the total size by weight; one that would exceed ``max_epochs`` times
    its source stops there and its excess is shared among the others. ``low``
    and ``high`` bound the source's part of [0, 1). ``sizes`` has one row per
    source, so its ordered windows stay small whatever the number of documents.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("source_no") % len(weights) + 1).cast("int"))
    ranked = (sizes.withColumn("source_no", F.row_number().over(by_name) - 1)
              .withColumn("weight", turn).withColumn("most", F.col("source_size") * F.lit(float(max_epochs))))
    # The sources that fill up first (least room per weight) are settled first.
    filling = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    full = F.col("most") <= F.col("weight") * F.col("level")
    levelled = ranked.withColumn("level", level).withColumn("full", full)
    # The first source with room left fixes the level of all that follow.
    common = F.min(F.when(~F.col("full"), F.struct(F.col("most") / F.col("weight"), "source_no", "level"))).over(everything)["level"]
    target = F.when(F.col("full"), F.col("most")).otherwise(F.col("weight") * common)
    ends = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    share_end = F.sum("target").over(ends) / F.nullif(F.sum("target").over(everything), F.lit(0.0))
    return (levelled.withColumn("target", target).withColumn("quota", F.round("target").cast("long"))
            .withColumn("high", share_end)
            .withColumn("low", F.coalesce(F.lag("high").over(Window.orderBy("source_no")), F.lit(0.0)))
            .select("source", "source_no", "source_size", "target", "quota", "low", "high"))


def _before(rows: DataFrame, value: Column, order: Sequence[str | Column]) -> DataFrame:
    """``rows`` with ``first``: the sum of ``value`` over earlier rows of the same
    ``source_no``, in order of ``bucket`` and then ``order``."""
    rows = rows.withColumn("_value", value)
    totals = rows.groupBy("source_no", "bucket").agg(F.sum("_value").alias("_total"))
    earlier = Window.partitionBy("source_no").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("source_no", "bucket", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("source_no", "bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inner = rows.withColumn("_inner", F.coalesce(F.sum("_value").over(within), F.lit(0)))
    return (inner.join(offsets, ["source_no", "bucket"])
            .withColumn("first", F.col("_offset") + F.col("_inner")).drop("_value", "_inner", "_offset", "bucket"))


def slot_schedule(targets: DataFrame, block_words: int) -> DataFrame:
    """``slot, source_no, turn``: which source fills each slot, and its how-manieth."""
    spark = targets.sparkSession
    needed = targets.select("source_no", F.ceil(F.col("quota") / block_words).alias("slots"))
    count = needed.agg(F.coalesce(F.sum("slots"), F.lit(0))).first()[0]
    # i / golden ratio in two parts keeps the fraction exact enough for any i.
    part = F.lit((LOW_SLOTS * GOLDEN) % 1.0)
    point = (F.col("slot") % LOW_SLOTS * F.lit(GOLDEN) + F.floor(F.col("slot") / LOW_SLOTS) * part) % 1.0
    points = spark.range(count).withColumnRenamed("id", "slot").withColumn("point", point)
    cells = (targets.where("high > low")
             .select("source_no", "low", "high", F.explode(F.sequence(
                 F.floor(F.col("low") * CELLS), F.least(F.floor(F.col("high") * CELLS), F.lit(CELLS - 1)))).alias("cell")))
    placed = (points.withColumn("cell", F.floor(F.col("point") * CELLS)).join(cells, "cell")
              .where("point >= low and point < high")
              .select("slot", "source_no", F.floor(F.col("slot") / BUCKET_ROWS).alias("bucket")))
    ranked = _before(placed, F.lit(1), ["slot"]).withColumnRenamed("first", "turn")
    drawn = ranked.groupBy("source_no").agg(F.count(F.lit(1)).alias("drawn"))
    missing = (needed.join(drawn, "source_no", "left").withColumn("drawn", F.coalesce("drawn", F.lit(0)))
               .where("drawn < slots")
               .select("source_no", F.explode(F.sequence("drawn", F.col("slots") - 1)).alias("turn"))
               .select((F.lit(count) + F.col("turn")).alias("slot"), "source_no", "turn"))
    return (ranked.join(needed, "source_no").where("turn < slots").select("slot", "source_no", "turn")
            .unionByName(missing))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: Sequence[float] = (5, 2, 1), max_epochs: int = 3, block_words: int = 512,
                seed: int = 0) -> DataFrame:
    """The mix as pieces: ``slot, doc_id, source, size, source_size, target,
    first, nth, pass_no, from_word, to_word``.

    A piece is words ``from_word`` up to ``to_word`` of the document, counted from
    0; ``slot`` orders the mix, and only blocks that the schedule gives a slot are taken. A document
    appears in up to ``max_epochs`` passes (``pass_no``) over its source; ``nth`` tells repeated rows apart.
    Documents that the mix leaves out, those without a word included, keep a row whose slot and words are NULL. A NULL source is a
    source of its own; repeated rows each count; an empty table gives an
    empty result. The same rows, weights and seed give the same mix.
    """
    sized = docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                        word_count(F.col(text_col)).alias("size")).checkpoint()
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights,
                             max_epochs).checkpoint()
    buckets = sized.count() // BUCKET_ROWS + 1
    place = F.xxhash64(F.lit(seed), "doc_id", "size")
    nth = F.row_number().over(Window.partitionBy("source_no", "bucket").orderBy("place", "doc_id"))
    known = targets.withColumnRenamed("source", "_source")
    streams = _before(
        sized.join(known, sized["source"].eqNullSafe(known["_source"])).drop("_source", "low", "high")
        .withColumn("place", place).withColumn("bucket", F.pmod("place", F.lit(buckets))).withColumn("nth", nth),
        F.col("size"), ["place", "doc_id"])
    epochs = F.when(F.col("size") > 0, F.sequence(F.lit(0), F.greatest(F.lit(0), F.ceil(F.col("quota") / F.col("source_size")) - 1)))
    start = F.col("epoch") * F.col("source_size") + F.col("first")
    spans = (streams.withColumn("epoch", F.explode_outer(epochs)).withColumn("start", start)
             .withColumn("end", F.least(F.col("start") + F.col("size"), "quota")))
    turns = F.when(F.col("end") > F.col("start"),
                   F.sequence(F.floor(F.col("start") / block_words), F.floor((F.col("end") - 1) / block_words)))
    placed = spans.withColumn("turn", F.explode_outer(turns)).join(slot_schedule(targets, block_words), ["source_no", "turn"], "left")
    taken = F.col("slot").isNotNull()
    return placed.select(
        "slot", "doc_id", "source", "size", "source_size", "target", "first", "nth", F.col("epoch").alias("pass_no"),
        F.when(taken, F.greatest("start", F.col("turn") * block_words) - F.col("start")).alias("from_word"),
        F.when(taken, F.least("end", (F.col("turn") + 1) * block_words) - F.col("start")).alias("to_word"))


def words_taken(mix: DataFrame) -> DataFrame:
    """``doc_id, source, size, source_size, target, taken`` per document of a mix."""
    return (mix.groupBy("doc_id", "source", "size", "source_size", "target", "first", "nth")
            .agg(F.coalesce(F.sum(F.col("to_word") - F.col("from_word")), F.lit(0)).alias("taken")).drop("first", "nth"))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                    **how) -> DataFrame:
    """``docs`` as the mix has them: a document once for every pass over its source that
    takes any of its words, whole each time, and not at all if none does. They come in the order
    of the mix, each where the pass first takes it, so every stretch has the wanted proportions."""
    mix = mix_sources(docs, id_col, text_col, source_col, **how)
    copies = (mix.where("slot is not null").groupBy(F.col("doc_id").alias("_id"), "pass_no")
              .agg(F.min("slot").alias("_slot")).drop("pass_no").checkpoint())
    return (docs.join(bounded_broadcast(copies), F.col(id_col).eqNullSafe(F.col("_id")))
            .orderBy("_slot", "_id").select(*docs.columns))
