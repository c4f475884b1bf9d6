"""Web archives, source mixes and vector links against plain-Python versions."""

import gzip
import hashlib
import io
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from geotone.llm import mixing, queries, vector_dedup, warc
from geotone.session import new_run_dir

from llm import plain


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_archived_captures(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    first = {}
    for i in sorted(pages):
        first.setdefault(pages[i], i)
    again = lambda i: len(pages[i]) >= 100 and first[pages[i]] != i
    found = queries.archived_captures(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()
    assert sorted(map(tuple, found)) == [
        (i, len(b), hashlib.sha256(b).hexdigest(), "revisit" if again(i) else "response", first[b] if again(i) else None) for i, b in sorted(pages.items())]


def test_captures_keep_their_bytes(spark):
    html = ["a\r\n\r\nWARC/1.1\r\n\r\n", None, "", "é𝒳" * 60, "é𝒳" * 60, "\n" * 200, "x" * 3_000_000]
    pages = spark.createDataFrame([(i, f"http://a.example/{i}\r\nInjected: 1" if i else None, h, "y") for i, h in enumerate(html)],
                                  "page_id long, url string, html string, payload string")
    path = new_run_dir(spark, "test-captures")
    warc.write_captures(pages, path)
    captures = warc.assemble_captures(warc.read_records(spark, path)).collect()
    by_page = {int(c.metadata[0].fields["page-id"]): c for c in captures}
    assert sorted(by_page) == list(range(len(html)))
    for i, h in enumerate(html):
        response = by_page[i].response
        assert by_page[i].request.record_type == "request" and response.payload_bytes == len((h or "").encode())
        if i != 4:
            assert bytes(response.payload) == (h or "").encode()
    assert by_page[4].response.record_type == "revisit" and by_page[4].response.refers_to == by_page[3].capture_id


def test_every_row_has_a_capture(spark):
    """Repeated rows, one id with several texts, and rows without an id."""
    long = "same text " * 20
    rows = [(1, "u", "one"), (1, "u", "two"), (1, "u", "one"), (2, "u", long), (2, "u", long), (None, "u", long), (None, None, "x"), (None, None, None), (3, "v", long)]
    folder = new_run_dir(spark, "test-repeated-pages")
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    found = queries.archived_captures(spark, folder).collect()
    size = len(long)
    assert Counter((r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in found) == Counter([
        (1, 3, "response", None), (1, 3, "response", None), (1, 3, "response", None), (2, size, "response", None), (2, size, "revisit", 2),
        (None, size, "revisit", 2), (None, 1, "response", None), (None, 0, "response", None), (3, size, "revisit", 2)])


def test_records_join_through_each_other(spark):
    rows = [("r1", "response", []), ("q1", "request", ["r1"]), ("m1", "metadata", ["q1"]), ("r2", "response", ["q2"]), ("q2", "request", []), ("alone", "metadata", ["gone"])]
    records = spark.createDataFrame(rows, "record_id string, record_type string, concurrent_to array<string>")
    found = {c.capture_id: (c.request and c.request.record_id, [m.record_id for m in c.metadata]) for c in warc.assemble_captures(records).collect()}
    assert found == {"r1": ("q1", ["m1"]), "r2": ("q2", []), "gone": (None, ["alone"])}


def test_records_join_through_long_chains(spark):
    """Links in either direction, a circle without a response, and two responses at unequal distance."""
    chain = [f"m{i}" for i in range(7)]
    rows = [("r1", "response", []), ("r2", "revisit", ["m6"]), ("c1", "metadata", ["c2"]), ("c2", "metadata", ["c1"])]
    rows += [(name, "metadata", [chain[i - 1] if i else "r1"]) for i, name in enumerate(chain)]
    random.Random(1).shuffle(rows)
    records = spark.createDataFrame(rows, "record_id string, record_type string, concurrent_to array<string>")
    found = {r.record_id: r.capture for r in warc.nearest_captures(records).collect()}
    assert found == {name: "r1" if i <= 3 else "r2" for i, name in enumerate(chain)}
    assert warc.assemble_captures(records.where("record_id = ''")).isEmpty()


def test_archives_cut_short_keep_their_whole_records():
    whole = b"".join(b"WARC/1.1\r\nWARC-Record-ID: <%d>\r\nContent-Length: 5000\r\n\r\n%s\r\n\r\n" % (i, random.Random(i).randbytes(5000)) for i in range(6))
    packed = gzip.compress(whole)
    read = lambda content: len(list(warc.parse_records(io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content))))))
    assert read(packed) == 6 and 1 <= read(packed[:len(packed) // 2]) <= 3
    spoilt = packed[:len(packed) // 2] + b"\0" * 2000 + packed[len(packed) // 2 + 2000:]
    assert read(spoilt) <= 6 and read(b"\x1f\x8b junk") == 0


def targets(sizes, weights=(5, 2, 1), most=3):
    """Targets by filling up one source after another."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full: set = set()
    while True:
        left = sum(sizes.values()) - sum(most * sizes[s] for s in full)
        level = left / max(1, sum(weight[s] for s in names if s not in full))
        over = {s for s in names if s not in full and weight[s] * level > most * sizes[s]}
        if not over:
            return {s: most * sizes[s] if s in full else weight[s] * level for s in names}
        full |= over


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_source_mix(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source").collect()
    check_mix(queries.source_mix(spark, folder).collect(), docs)


def check_mix(rows, docs):
    size = {r.doc_id: len(plain.WORD.findall(r.text or "")) for r in docs}
    sizes = Counter()
    for r in docs:
        sizes[r.source] += size[r.doc_id]
    wanted, taken = targets(sizes), Counter()
    assert sorted(r.doc_id for r in rows) == sorted(r.doc_id for r in docs)
    for r in rows:
        assert r.size == size[r.doc_id] and r.source_size == sizes[r.source] and abs(r.target - wanted[r.source]) < 1e-6 * max(1, r.target)
        assert 0 <= r.taken <= 3 * r.size
        taken[r.source] += r.taken
    assert all(abs(taken[s] - t) <= 1 for s, t in wanted.items())


def test_mix_of_odd_sources(spark):
    """A source that fills up, one without a word, a nameless one, and texts of any length."""
    rows = [(i, " ".join(["w"] * (i % 9)), "b") for i in range(400)] + [(1000, "one two", "a"), (1001, None, None), (1002, "x " * 70_000, None), (1003, " ", "c"), (1004, "", "")]
    docs = spark.createDataFrame([(*r, 1, "z") for r in rows], "doc_id long, text string, source string, size int, bucket string")
    mix = mixing.mix_sources(docs).checkpoint()
    check_mix(mixing.words_taken(mix).collect(), docs.collect())
    assert sorted(map(str, mix.collect())) == sorted(map(str, mixing.mix_sources(docs.repartition(7)).collect()))
    slots = [r.source for r in mix.where("slot is not null").select("slot", "source").distinct().orderBy("slot").collect()]
    share = slots.count(None) / len(slots)
    assert all(abs(slots[i:i + 50].count(None) / 50 - share) < 0.1 for i in range(0, len(slots) - 50, 10))
    assert mixing.mix_sources(docs.where(F.lit(False))).isEmpty()
    again = mixing.mixed_documents(docs).groupBy("doc_id").count().collect()
    assert max(r["count"] for r in again) == 3 and {r.doc_id for r in again} <= {r[0] for r in rows if (r[1] or "").strip()}


def test_mix_takes_what_the_schedule_places(spark, monkeypatch):
    rows = [(i, "one two three four", "ab"[i % 2]) for i in range(600)] + [(7, " ", "a"), (7, " ", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert mixing.words_taken(mixing.mix_sources(docs, block_words=16)).count() == len(rows)
    # The documents' order keeps the shares of 5 to 2 in every stretch of the mix.
    order = [r.source for r in mixing.mixed_documents(docs, block_words=16).collect()]
    assert all(abs(order[i:i + 100].count("a") / 100 - 5 / 7) < 0.12 for i in range(0, len(order) - 100, 20))
    planned = mixing.slot_schedule
    monkeypatch.setattr(mixing, "slot_schedule", lambda *how: planned(*how).where("slot < 10"))
    taken = mixing.words_taken(mixing.mix_sources(docs, block_words=16)).agg(F.sum("taken")).first()[0]
    assert taken == 160


def test_vector_links(spark):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((40, 16))
    rows = [(i, (centres[i % 40] + rng.standard_normal(16) * 0.04 * (i % 5)).tolist(), i % 40 % 3) for i in range(1500)]
    near = rng.standard_normal(16)
    rows += [(2000 + i, (near + rng.standard_normal(16) * 0.03).tolist(), 7) for i in range(2500)]
    rows += [(5000, None, 1), (5001, [0.0] * 16, 1), (5002, [float("nan")] * 16, 1), (5003, rows[0][1], None), (5004, [1.0, None], 1), (5005, [], 1),
             (5006, [float("inf")] * 16, 1), (5007, rows[0][1], rows[0][2]), (5008, [1e200, 1e200], 1), (5009, [1e-200, 1e-200], 1)]
    schema = "vec_id long, embedding array<double>, label int, node string, root int"
    found = vector_dedup.near_duplicate_vectors(spark.createDataFrame([(*r, "n", 0) for r in rows], schema)).collect()
    usable = [(5008, [1.0, 1.0], 1), (5009, [1.0, 1.0], 1)]
    links = plain.linked_vectors(rows[:-2] + usable)
    root = plain.components(list(links), [(a, b) for a in links for b in links[a]])
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == {v: (len(x), root[v], root[v] == v) for v, x in links.items()}
    assert vector_dedup.near_duplicate_vectors(spark.createDataFrame([], schema)).isEmpty()
