"""Phrases whose words occur together more often than chance would have it.

Counting every phrase of a corpus exactly needs a counter for each distinct one, most of
which occur once. Two passes avoid that:

1. Phrases are dealt by hash into partitions, each with a Misra-Gries summary: a bounded
   set of counters that, when full, lowers all of them by the same amount. A summary with
   more counters than its partition's occurrences divided by the threshold cannot lose a phrase
   that reaches the threshold. Summaries merge, so every task sends what it has counted.
2. The survivors, at most a hundredth of all occurrences at a threshold of 100, are counted exactly.

A phrase is never more frequent than its parts. Word pairs are therefore summarised first,
and longer phrases only where all of their pairs survived. Survivors travel to the tasks as a bit
filter of fixed size, which may let others through but never holds one back.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geotone.functions.joins import bounded_broadcast

#: Characters that end a piece of text; phrases don't cross them.
PIECE_ENDS = ".,;:!?\n\x0b\x0c\r"
#: Counters in the summary of one hash partition.
CAPACITY = 200_000
#: The survivors' filter has 2 ** FILTER_BITS bits, 8 MB.
FILTER_BITS = 26
#: Words that a task handles at a time.
SLICE_WORDS = 1_000_000
#: Distinct phrases that a task counts before it passes them on.
HELD_PHRASES = 300_000
MIX = np.int64(0x5851F42D4C957F2D)


def piece_words(text: Column) -> Column:
    """Words in lower-case A-Z; an empty string or a line feed stands between pieces and at the end."""
    marked = F.translate(F.concat(F.coalesce(text, F.lit("")), F.lit("\n")), string.ascii_uppercase + PIECE_ENDS,
                         string.ascii_lowercase + "\n" * len(PIECE_ENDS))
    return F.split(F.regexp_replace(marked, "\n+", " \n "), "[ \t]+")


def is_word(word: Column) -> Column:
    return ~word.isin("", "\n")


class Summary:
    """Misra-Gries counters of one hash partition.

    ``lost`` is how much any key's count may be too low. It stays below ``threshold``
    whatever comes in, so no key that occurs ``threshold`` times can disappear.
    """

    def __init__(self, threshold: int, capacity: int = CAPACITY):
        self.threshold, self.capacity, self.lost = threshold, capacity, 0
        self.keys, self.counts = np.empty(0, np.int64), np.empty(0, np.int64)

    def merge(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.keys, at = np.unique(np.concatenate([self.keys, keys]), return_inverse=True)
        self.counts = np.bincount(at, np.concatenate([self.counts, counts]), len(self.keys)).astype(np.int64)
        if len(self.keys) > self.capacity:
            cut = np.partition(self.counts, -self.capacity - 1)[-self.capacity - 1]
            cut = min(int(cut), self.threshold - 1 - self.lost)
            self.lost += cut
            left = self.counts > cut
            self.keys, self.counts = self.keys[left], self.counts[left] - cut

    def survivors(self) -> np.ndarray:
        return self.keys[self.counts + self.lost >= self.threshold]


def bit_filter(keys: DataFrame) -> np.ndarray:
    """The filter of ``key`` values, put together on the cluster; its size doesn't depend on theirs."""
    slot = F.shiftright("key", 6).bitwiseAND((1 << FILTER_BITS - 6) - 1)
    bit = F.expr("bit_or(shiftleft(1L, CAST(key & 63 AS INT)))")
    rows = keys.groupBy(slot.alias("slot")).agg(bit.alias("bits")).toArrow()
    bits = np.zeros(1 << FILTER_BITS - 6, np.int64)
    bits[rows["slot"].to_numpy()] = rows["bits"].to_numpy()
    return bits


def phrases_at(words: np.ndarray, sizes: range, bits: np.ndarray, filtered: range) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per size: the places where a phrase may be frequent, and the keys of those phrases.

    ``words`` are hashes, 0 between pieces. Phrases of the ``filtered`` sizes, alone or inside longer ones, must be in ``bits``.
    """
    keys, good = words, words != 0
    for size in range(1, sizes[-1] + 1):
        if size > 1:
            keys, good = keys[:-1] * MIX + words[size - 1:], good[:-1] & good[1:]
        if size in filtered:
            at = np.flatnonzero(good)
            known = keys[at]
            good = np.zeros(len(keys), bool)
            good[at[bits[known >> 6 & len(bits) - 1] >> (known & 63) & 1 == 1]] = True
        if size in sizes:
            at = np.flatnonzero(good)
            yield size, at, keys[at]


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Runs of whole rows with about ``SLICE_WORDS`` words each."""
    ends = np.cumsum(pc.list_value_length(batch["hashes"]).to_numpy(zero_copy_only=False))
    begin = 0
    while begin < len(ends):
        before = ends[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(ends, before + SLICE_WORDS, "right")))
        yield batch.slice(begin, end - begin)
        begin = end


def surviving_phrases(texts: DataFrame, sizes: range, bits: np.ndarray, filtered: range, threshold: int, words: int) -> DataFrame:
    """``key`` of every phrase that may occur ``threshold`` times; ``words`` is the corpus's size."""
    parts = 1 + 2 * words * len(sizes) // (threshold * CAPACITY)
    shared = texts.sparkSession.sparkContext.broadcast(bits)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = [k for _, _, k in phrases_at(part["hashes"].flatten().to_numpy(), sizes, shared.value, filtered)]
                keys, counts = np.unique(np.concatenate(found), return_counts=True)
                dealt = (keys >> 32) % parts
                order = np.argsort(dealt, kind="stable")
                ends = np.concatenate([[0], np.cumsum(np.bincount(dealt, minlength=parts))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(parts, dtype=np.int32)), pa.ListArray.from_arrays(ends, keys[order]),
                     pa.ListArray.from_arrays(ends, counts[order])], ["part", "keys", "counts"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, Summary] = {}
        for batch in batches:
            for part, keys, counts in zip(batch["part"].to_pylist(), batch["keys"], batch["counts"]):
                merged.setdefault(part, Summary(threshold)).merge(keys.values.to_numpy(), counts.values.to_numpy())
        for summary in merged.values():
            yield pa.RecordBatch.from_arrays([pa.array(summary.survivors())], ["key"])

    dealt = texts.select("hashes").mapInArrow(count, "part int, keys array<long>, counts array<long>")
    return dealt.repartition(parts, "part").mapInArrow(merge, "key long")


def task_counts(texts: DataFrame, sizes: range, bits: np.ndarray, held: int = HELD_PHRASES) -> DataFrame:
    """``lang, phrase, count``: what each task counted of the phrases in the filter.

    A task adds up all of its texts, so a phrase has one row per task, or more where ``held`` distinct phrases are exceeded.
    There is one task per core: were there more in a larger corpus, the rows would grow with both the phrases and the tasks.
    """
    shared = texts.sparkSession.sparkContext.broadcast(bits)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counted: list[pa.Table] = []
        for part in (part for batch in batches for part in slices(batch)):
            words, row = part["words"].flatten(), pc.list_parent_indices(part["words"])
            for size, at, _ in phrases_at(part["hashes"].flatten().to_numpy(), sizes, shared.value, range(1, sizes[-1] + 1)):
                phrase = pc.binary_join_element_wise(*[words.take(pa.array(at + k)) for k in range(size)], " ")
                found = pa.table({"lang": part["lang"].take(row.take(pa.array(at))), "phrase": phrase})
                found = found.group_by(["lang", "phrase"], use_threads=False).aggregate([([], "count_all")])
                counted.append(found.select(["lang", "phrase", "count_all"]).rename_columns(["lang", "phrase", "count"]))
            total = pa.concat_tables(counted).group_by(["lang", "phrase"], use_threads=False).aggregate([("count", "sum")])
            counted = [total.select(["lang", "phrase", "count_sum"]).rename_columns(["lang", "phrase", "count"])]
            if total.num_rows > held:
                yield from counted.pop().to_batches()
        for rest in counted:
            yield from rest.to_batches()

    cores = texts.sparkSession.sparkContext.defaultParallelism
    return texts.coalesce(cores).mapInArrow(count, "lang string, phrase string, count long")


def count_phrases(texts: DataFrame, sizes: range, bits: np.ndarray, threshold: int) -> DataFrame:
    """``lang, phrase, a``: exact counts, from ``threshold`` on, of the phrases in the filter."""
    return (task_counts(texts, sizes, bits).groupBy("lang", "phrase")
            .agg(F.sum("count").alias("a")).where(F.col("a") >= threshold))


def association(a: str, n: str, l: str, r: str) -> Column:
    """floor(1000 a n / (l r)) without rounding, whatever the counts' product."""
    exact = lambda c: F.col(c).cast("decimal(38,0)")
    return F.call_function("div", exact(a) * exact(n) * 1000, exact(l) * exact(r))


def collocations(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", threshold: int = 100,
                 longest: int = 5, most: int = 2000, covered: int = 100) -> DataFrame:
    """Each language's ``most`` strongest phrases of 2 to ``longest`` words: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` counts the phrase, ``n`` the language's words. Of the ways to cut the phrase in two, with
    parts that occur ``l`` and ``r`` times, the one with the least ``score`` = floor(1000 a n / (l r)) counts. A
    phrase is left out if a longer one that contains it has at least ``covered`` percent of its occurrences.

    NULL languages are ``und``; NULL, empty and blank texts have no words. Repeated rows count each time; an empty
    table, or one without frequent phrases, gives no rows. Ties go to the shortest first part, then to the
    more frequent phrase, then to byte order. Other columns, whatever their names, are ignored.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), piece_words(F.col(text_col)).alias("words"))
    counts = (texts.select("lang", F.explode("words").alias("phrase")).where(is_word(F.col("phrase")))
              .groupBy("lang", "phrase").agg(F.count(F.lit(1)).alias("a")).checkpoint())
    totals = counts.groupBy("lang").agg(F.sum("a").alias("n")).checkpoint()
    words = totals.agg(F.sum("n")).first()[0] or 0
    frequent = counts.where(F.col("a") >= threshold)

    sizes = range(2, longest + 1)
    hashed = texts.withColumn("hashes", F.transform("words", lambda w: F.when(is_word(w), F.xxhash64("lang", w)).otherwise(0)))
    bits = bit_filter(frequent.select(F.xxhash64("lang", "phrase").alias("key")))
    for some, filtered in ((sizes[:1], range(1, 2)), (sizes[1:], range(1, 3))):
        if some:
            bits = bits | bit_filter(surviving_phrases(hashed, some, bits, filtered, threshold, words))
    phrases = count_phrases(hashed, sizes, bits, threshold).checkpoint()

    split = phrases.withColumn("parts", F.split("phrase", " "))
    span = lambda start, length: F.array_join(F.slice("parts", start, length), " ")
    known = frequent.unionByName(phrases)
    cuts = (split.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("parts") - 1)))
            .select("lang", "phrase", "a", "k", span(F.lit(1), F.col("k")).alias("first"),
                    span(F.col("k") + 1, F.size("parts")).alias("rest"))
            .join(known.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l")), ["lang", "first"])
            .join(known.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r")), ["lang", "rest"])
            # One row per language: shipped, so that a common language's phrases stay spread out.
            .join(bounded_broadcast(totals), "lang"))
    scored = (cuts.withColumn("score", association("a", "n", "l", "r"))
              .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "n", "cut.score", "cut.l", "cut.r"))

    inner = (split.where(F.size("parts") > 2)
             .withColumn("length", F.explode(F.sequence(F.lit(2), F.size("parts") - 1)))
             .withColumn("start", F.explode(F.sequence(F.lit(1), F.size("parts") - F.col("length") + 1)))
             .groupBy("lang", span(F.col("start"), F.col("length")).alias("phrase")).agg(F.max("a").alias("longer")))
    kept = scored.join(inner, ["lang", "phrase"], "left").where("longer is null or 100 * longer < a * " + str(covered))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
