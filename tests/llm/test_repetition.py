"""Token counts, frequent phrases and periodic runs, against libraries and plain-Python versions."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from geotone.llm import collocations, periodic_runs, queries, token_counts

from llm import plain

TOKENIZERS = {name: os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")}
LONG = " ".join(f"w{i % 7001}" for i in range(150_000))
ODD_TEXTS = [None, "", " \n\t ", "a", "a", "Tie tie tie", "x " * 40, "<|endoftext|> and </s>", "𝒳 𝒴 \0 null byte", "tie one\x1ctwo three", LONG, LONG]


def odd_docs(spark):
    """Odd texts, repeated and NULL keys, and columns whose names the operators use inside."""
    rows = [(i // 2 if i else None, t, None if i % 3 else "en", "x", 1, 2) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, row string, digest int, n_tokens int")


# ---------------------------------------------------------------- token counts
def library_counts(name, texts):
    if name.endswith(".model"):
        from sentencepiece import SentencePieceProcessor
        return [len(ids) for ids in SentencePieceProcessor(model_file=TOKENIZERS[name]).encode(texts)]
    from tokenizers import Tokenizer
    return [len(e) for e in Tokenizer.from_file(TOKENIZERS[name]).encode_batch(texts, add_special_tokens=False)]


@pytest.mark.parametrize("name", TOKENIZERS)
def test_counts_equal_the_librarys(spark, tmp_path, name):
    found = token_counts.count_tokens(odd_docs(spark), str(tmp_path), TOKENIZERS[name])
    assert found.columns == ["doc_id", "lang", "row", "digest", "n_bytes", "n_tokens"]
    texts = [t or "" for t in ODD_TEXTS]
    wanted = [(i // 2 if i else None, len(t.encode()), n) for i, (t, n) in enumerate(zip(texts, library_counts(name, texts)))]
    assert Counter((r.doc_id, r.n_bytes, r.n_tokens) for r in found.collect()) == Counter(wanted)


def test_texts_are_encoded_once_ever(spark, tmp_path, monkeypatch):
    encoded = []
    encode = token_counts.encode_texts

    def counted(texts, *rest):
        texts = texts.checkpoint()
        encoded.append(sorted(r.text for r in texts.collect()))
        return encode(texts, *rest)

    monkeypatch.setattr(token_counts, "encode_texts", counted)
    first = spark.createDataFrame([(1, "one"), (2, "one"), (3, None)], "doc_id long, text string")
    more = first.union(spark.createDataFrame([(4, "four"), (5, "One")], first.schema))
    run = lambda docs, name="byte_bpe_50k.json", **k: token_counts.count_tokens(docs, str(tmp_path), TOKENIZERS[name], **k).count()
    assert [run(first), run(more), run(more), run(more, "piece_bpe_32k.model")] == [3, 5, 5, 5]
    assert encoded == [["", "one"], ["One", "four"], [], ["", "One", "four", "one"]]
    assert run(more, normalise=F.lower) == 5 and encoded[-1] == []
    monkeypatch.setattr(token_counts, "MOST_SHIPPED", 0)
    assert run(more.union(spark.createDataFrame([(6, "six")], first.schema))) == 6 and encoded[-1] == ["six"]


def test_an_empty_table_has_no_counts(spark, tmp_path):
    assert token_counts.count_tokens(odd_docs(spark).limit(0), str(tmp_path), TOKENIZERS["byte_bpe_50k.json"]).count() == 0


def test_stored_documents_are_counted(spark, data_root):
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{data_root}/odd/documents.parquet").collect()}
    wanted = dict(zip(docs, library_counts("byte_bpe_50k.json", list(docs.values()))))
    found = queries.document_token_counts(spark, f"{data_root}/odd").collect()
    assert {r.doc_id: (r.n_tokens, r.over_limit) for r in found} == {d: (n, n > 512) for d, n in wanted.items()}


# ---------------------------------------------------------------- collocations
def phrase_rows(found):
    return sorted((r.lang, r["rank"], r.phrase, r.a, r.l, r.r, r.n, r.score) for r in found.collect())


@pytest.mark.parametrize("tables,threshold", [("sf0.01", 100), ("odd", 3)])
def test_collocations_of_stored_documents(spark, data_root, tables, threshold):
    docs = spark.read.parquet(f"{data_root}/{tables}/documents.parquet")
    wanted = plain.collocations([(r.lang, r.text) for r in docs.collect()], threshold)
    assert wanted and phrase_rows(collocations.collocations(docs, threshold=threshold)) == wanted


@pytest.mark.parametrize("capacity", [3, 200_000])
def test_collocations_of_odd_texts(spark, monkeypatch, capacity):
    monkeypatch.setattr(collocations, "CAPACITY", capacity)
    monkeypatch.setattr(collocations, "SLICE_WORDS", 50)
    draw = random.Random(3)
    made = [" ".join(draw.choice(["big apple", "Big Apple pie", "a", "b", "c.", "x,y", "\t", "été"]) for _ in range(60)) for _ in range(40)]
    docs = odd_docs(spark).where("length(text) < 1000 or text is null").select("lang", "text", "row", "digest")
    docs = docs.union(spark.createDataFrame([("en" if i % 3 else None, t, "x", 1) for i, t in enumerate(made)], docs.schema))
    wanted = plain.collocations([(r.lang, r.text) for r in docs.collect()], 20)
    assert wanted and phrase_rows(collocations.collocations(docs, threshold=20)) == wanted
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_a_task_passes_on_each_phrase_once(spark):
    """However many batches its texts come in; with little room it passes on more rows, which add up to the same."""
    docs = spark.createDataFrame([("en", "a b c", [1, 2, 3, 0])] * 100, "lang string, text string, hashes array<long>").coalesce(1)
    texts = docs.select("lang", F.split(F.concat("text", F.lit(" \n")), " ").alias("words"), "hashes")
    everything = np.full(1 << collocations.FILTER_BITS - 6, -1)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10")
    try:
        once, often = (collocations.task_counts(texts, range(2, 4), everything, **room).collect() for room in ({}, {"held": 2}))
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert sorted(map(tuple, once)) == [("en", "a b", 100), ("en", "a b c", 100), ("en", "b c", 100)]
    assert len(often) == 30 and {r["count"] for r in often} == {10}


def test_phrase_counts_do_not_grow_with_the_splits_of_the_input(spark):
    cores = spark.sparkContext.defaultParallelism
    docs = spark.range(0, 400, 1, 4 * cores).select(F.lit("en").alias("lang"), F.split(F.lit("a b \n"), " ").alias("words"),
                                                    F.array(*[F.lit(k).cast("long") for k in (1, 2, 0)]).alias("hashes"))
    found = collocations.task_counts(docs, range(2, 3), np.full(1 << collocations.FILTER_BITS - 6, -1)).collect()
    assert len(found) <= cores and sum(r["count"] for r in found) == 400


def test_scores_pass_64_bits(spark):
    """A product of counts far beyond 64 bits is divided exactly."""
    a, n, l, r = 3 * 10**9 + 1, 7 * 10**12 + 3, 4 * 10**9 + 7, 3 * 10**9 + 1
    row = spark.range(1).select(*[F.lit(v).cast("long").alias(k) for k, v in dict(a=a, n=n, l=l, r=r).items()])
    assert row.select(collocations.association("a", "n", "l", "r").alias("s")).first().s == 1000 * a * n // (l * r)


def test_a_full_summary_keeps_frequent_keys():
    draw = np.random.default_rng(5)
    keys = np.concatenate([draw.integers(0, 1 << 40, 60_000), np.repeat(np.arange(40), 120)])
    draw.shuffle(keys)
    summary = collocations.Summary(threshold=100, capacity=800)
    for part in np.array_split(keys, 90):
        summary.merge(*np.unique(part, return_counts=True))
        assert len(summary.keys) <= 800 or summary.lost == 99
    assert summary.lost > 0 and set(range(40)) <= set(summary.survivors().tolist())


# ---------------------------------------------------------------- periodic runs
def found_runs(docs):
    flat = np.array([w for d in docs for w in d], np.int64)
    return periodic_runs.find_runs(flat, np.cumsum([len(d) for d in docs], dtype=np.int64))


def test_runs_of_random_words():
    draw = random.Random(11)
    for _ in range(600):
        docs, wanted = [], []
        for _ in range(draw.randint(1, 4)):
            letters = draw.choice([1, 2, 3, 40])
            words = [draw.randrange(letters) for _ in range(draw.randint(0, 60))]
            for _ in range(draw.randint(0, 3)):
                words += [draw.randrange(letters) for _ in range(draw.randint(1, 90))] * draw.randint(1, 5)
            begin = sum(map(len, docs))
            wanted += [(s + begin, n, q) for s, n, q in plain.runs(words)]
            docs.append(words)
        assert found_runs(docs) == wanted


def test_runs_with_long_periods():
    words = list(range(5000)) * 3 + [7] * 12 + list(range(9000, 9011)) * 2
    assert found_runs([words]) == [(0, 15000, 5000), (15000, 12, 1), (15012, 22, 11)]


def test_runs_of_odd_texts(spark):
    docs = odd_docs(spark)
    found = periodic_runs.periodic_runs(docs).collect()
    assert len(found) == len(ODD_TEXTS) and found[0].asDict().keys() == {"doc_id", "lang", "row", "digest", "n_tokens", "n_words", "runs", "collapsed"}
    wanted = Counter()
    for text in ODD_TEXTS:
        words = plain.WORD.findall(text or "")
        runs = [(0, 150_000, 7001)] if text == LONG else plain.runs(words)
        again = {i for start, length, period in runs for i in range(start + period, start + length)}
        wanted[len(words), tuple(runs), " ".join(w for i, w in enumerate(words) if i not in again)] += 1
    assert Counter((r.n_words, tuple(map(tuple, r.runs)), r.collapsed) for r in found) == wanted
    assert periodic_runs.periodic_runs(docs.limit(0)).count() == 0
