"""Quality rules whose thresholds adapt to each language and source.

Every document gets a few ratios that junk drives up. Each ratio is summarised
per language and source by a mergeable quantile sketch (KLL): partitions and later
loads merge without a second look at the texts. A document fails where a ratio
lies beyond a fence built from its own group's quantiles, so a source of
tables or of terse notes is judged by its own habits. Groups too small to
know their quantiles use their language's merged sketch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotone.llm.words import SPACE, word_array

WINDOW = 5
SYMBOLS = "#*$%&|<>"
#: Ratio and the least distance from the median that counts as odd. It decides only where a group has next
#: to no spread of its own, as with ratios that are zero in most documents.
RATIOS = {"symbol_ratio": 0.05, "dup_line_ratio": 0.4, "repeat_ratio": 0.2, "capital_ratio": 0.03, "mean_word": 0.5}
UPPER = 0.8


def repeated_words(docs: DataFrame) -> DataFrame:
    """Adds ``n_repeat_words`` from ``words``: how many words lie in a window of
    ``WINDOW`` words that occurs twice or more in the same document."""
    window = F.transform(F.slice("words", 1, F.greatest(F.size("words") - WINDOW + 1, F.lit(0))), lambda w, i: F.xxhash64(
        w, *[F.get(F.col("words"), i + k) for k in range(1, WINDOW)]))
    hashed = docs.withColumn("_windows", window)
    placed = F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"),
                    F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    ordered = hashed.withColumn("_ordered", placed)
    twin = lambda j, x: F.coalesce(F.get(F.col("_ordered"), j)["h"] == x["h"], F.lit(False))
    starts = F.sort_array(F.filter(F.transform("_ordered", lambda x, j: F.when(twin(j - 1, x) | twin(j + 1, x), x["i"])),
                                   lambda i: i.isNotNull()))
    started = ordered.withColumn("_starts", starts)
    # Overlapping windows share words: each adds what lies before the next one's start.
    added = F.transform("_starts", lambda i, j: F.least(F.lit(WINDOW), F.coalesce(F.get(F.col("_starts"), j + 1) - i, F.lit(WINDOW))))
    total = F.aggregate(added, F.lit(0).cast("long"), lambda a, x: a + x)
    return (started.withColumn("n_repeat_words", F.coalesce(total, F.lit(0)))
            .drop("_windows", "_ordered", "_starts"))


def measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
             source_col: str = "source") -> DataFrame:
    """Counts of every whole text: ``n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, n_capitals``, beside ``doc_id, lang, source``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    # One pass leaves the few characters that either count needs.
    marks = F.regexp_replace(text, f"[^A-Z{SYMBOLS}]++", "")
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(f"[^{SPACE}]"))
    return (repeated_words(
        docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"),
                    F.col(source_col).alias("source"))
        .withColumn("words", word_array(F.col("text"))).withColumn("lines", lines).withColumn("marks", marks))
        .select("doc_id", "lang", "source", F.size("words").cast("long").alias("n_words"),
                F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
                F.length(F.regexp_replace("marks", "[A-Z]", "")).cast("long").alias("n_symbols"),
                (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                "n_repeat_words", F.size("lines").cast("long").alias("n_lines"), F.length(F.regexp_replace("marks", "[^A-Z]", "")).cast("long").alias("n_capitals")))


def ratios(measured: DataFrame) -> DataFrame:
    """Adds the judged ratios, 0 where a document has nothing to divide by."""
    per = lambda part, whole: F.coalesce(F.col(part) / F.nullif(F.col(whole), F.lit(0)), F.lit(0.0))
    return measured.withColumns({
        "symbol_ratio": per("n_symbols", "word_chars"), "dup_line_ratio": per("n_dup_lines", "n_lines"),
        "repeat_ratio": per("n_repeat_words", "n_words"), "capital_ratio": per("n_capitals", "word_chars"),
        "mean_word": per("word_chars", "n_words")})


def adaptive_fences(rated: DataFrame, least_rows: int = 50, reach: float = 12.0) -> DataFrame:
    """``lang, source`` and a fence per ratio: the median plus ``reach`` times the
    distance from the median to the ``UPPER`` quantile, or plus the ratio's least distance
    if that is more. Junk in up to a fifth of a group doesn't move its fences. Quantiles come from KLL sketches of all documents with a word."""
    names = list(RATIOS)
    groups = (rated.where("n_words > 0").groupBy("lang", "source")
              .agg(F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(r).alias(r) for r in names]))
    langs = groups.groupBy("lang").agg(*[F.kll_merge_agg_double(r).alias(f"lang_{r}") for r in names])
    both = groups.alias("g").join(langs.alias("l"), F.col("g.lang").eqNullSafe(F.col("l.lang")))

    def fence(r: str, slack: float) -> Column:
        sketch = F.when(F.col("n") >= least_rows, F.col(r)).otherwise(F.col(f"lang_{r}"))
        middle, upper = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.5, UPPER))
        return (middle + F.greatest(F.lit(slack), reach * (upper - middle))).alias(f"{r}_fence")

    return both.select("g.lang", "g.source", *[fence(r, s) for r, s in RATIOS.items()])


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  source_col: str = "source", least_words: int = 10, most_repeated: float = 0.2) -> DataFrame:
    """Counts, ratios, fences, ``base_failed`` and ``kept`` per document.

    ``base_failed`` holds the two fixed rules: fewer than ``least_words`` words, or more
    than ``most_repeated`` of the words in repeated windows. ``kept`` also needs every ratio
    within its group's fence. NULL and blank texts have zero counts and fail; a
    NULL language or source is a group of its own; repeated rows repeat.
    """
    rated = ratios(measures(docs, id_col, text_col, lang_col, source_col).checkpoint())
    fences = adaptive_fences(rated).select(F.col("lang").alias("_lang"), F.col("source").alias("_source"),
                                           *[f"{r}_fence" for r in RATIOS])
    joined = rated.join(fences, rated["lang"].eqNullSafe(fences["_lang"]) & rated["source"].eqNullSafe(fences["_source"]), "left")
    failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    within = F.lit(True)
    for r in RATIOS:
        within = within & F.coalesce(F.col(r) <= F.col(f"{r}_fence"), F.lit(True))
    return (joined.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & within)
            .drop("_lang", "_source"))
