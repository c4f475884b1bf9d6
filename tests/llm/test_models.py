"""Operators that learn or sample: round trips, sums of chances, enumerated distributions and held-out rows."""

import math
import os
import random
import time
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from geotone.llm import html_extraction, quality_classifier, queries, segmentation
from geotone.llm.labelled_pages import MAIN, OTHER, labelled_pages

from llm import plain

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
DOCS = "doc_id long, text string, word string, context int, key long, row long"


def docs_of(spark, texts, first=0):
    """Documents with extra columns whose names the operators use inside."""
    return spark.createDataFrame([(i + first, t, "x", 1, 2, 3) for i, t in enumerate(texts)], DOCS)


def seating_weights(customers, discount):
    """Every way to seat customers one by one, by its number of tables: summed weights, opening weights aside."""
    weights = Counter()

    def seat(tables, left, weight):
        if not left:
            weights[len(tables)] += weight
            return
        for i, size in enumerate(tables):
            seat(tables[:i] + [size + 1] + tables[i + 1:], left - 1, weight * (size - discount))
        seat(tables + [1], left - 1, weight)

    seat([], customers, 1.0)
    return weights


def test_segmentations_spell_their_texts(spark):
    texts = [None, "", " ", "a", "Hello  world \n\n tab\t", "ünïcödé ▁ literal ▁▁", "𝒳 日本語 \0", "x" * 5000, " ".join(f"word{i}" for i in range(30_000)), "same", "same"]
    docs = docs_of(spark, texts).unionByName(spark.createDataFrame([(None, "no key", "", 0, 0, 0)], DOCS))
    found = segmentation.sample_segmentations(docs, PIECES, k=3)
    model, rows = segmentation.PieceModel.load(PIECES), found.collect()
    for i, text in [*enumerate(texts), (None, "no key")]:
        mine = sorted((r for r in rows if r.doc_id == i), key=lambda r: r["sample"])
        assert all(model.decode(r.pieces) == (text or "") for r in mine)
        assert len({tuple(r.pieces) for r in mine}) == len(mine) == (3 if len(text or "") > 1 and text.isascii() else len(mine))
        assert all(r.log_prob <= 1e-9 and r.log_inclusion <= 1e-9 for r in mine)
    again = segmentation.sample_segmentations(docs.repartition(5), PIECES, k=3).collect()
    exact = lambda found: Counter((r.doc_id, r["sample"], round(r.log_prob, 6), tuple(r.pieces)) for r in found)
    assert exact(again) == exact(rows)
    assert segmentation.sample_segmentations(docs.where(F.lit(False)), PIECES).isEmpty()


def test_remembered_words_take_bounded_memory():
    known, draw, most = segmentation.KnownChunks(segmentation.PieceModel.load(PIECES)), random.Random(3), 0
    for _ in range(10):
        known.look_up([" ".join("".join(draw.choices("etaoinshr", k=9)) for _ in range(25_000))])
        most = max(most, sum(column.room.nbytes for column in known.columns.values()))
    assert 0 < most < 150e6


def test_samples_follow_the_distribution_without_replacement():
    """Every segmentation of a short text, enumerated: first draws follow their chances, second ones those that remain."""
    model = segmentation.PieceModel.load(PIECES)
    keys = np.random.default_rng(1).integers(0, 1 << 62, 40_000)
    rows, rank, likely, _, count, ids = segmentation.sample_batch(segmentation.KnownChunks(model), ["then"] * len(keys), keys, 2)
    ends = np.cumsum(count)
    drawn = [tuple(ids[e - c:e]) for e, c in zip(ends, count)]
    chance = {d: math.exp(p) for d, p in zip(drawn, likely)}
    assert sum(chance.values()) <= 1 + 1e-9
    first = Counter(d for d, r in zip(drawn, rank) if r == 1)
    second = Counter(d for d, r in zip(drawn, rank) if r == 2)
    for d, p in chance.items():
        after = sum(q * p / (1 - q) for other, q in chance.items() if other != d)
        for seen, expected in ((first[d], p), (second[d], after)):
            assert abs(seen / len(keys) - expected) < 5 * math.sqrt(max(expected, 1e-4) / len(keys)) + 1e-3


def test_quality_of_unseen_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").where("quality is not null").collect()}
    rows = queries.quality_scores(spark, folder).collect()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) and r.held_out == (plain.remainder(r.doc_id, 5) == 0) for r in rows)
    held_out = [r for r in rows if r.held_out and r.doc_id in labels]
    assert sum(r.predicted == labels[r.doc_id] for r in held_out) > 0.97 * len(held_out) > 0


def test_quality_without_labels_or_texts(spark):
    docs = docs_of(spark, ["some text", None, "", " "])
    labels = spark.createDataFrame([(0, None), (None, 1), (77, 1)], "doc_id long, quality int")
    weights = quality_classifier.train_quality(docs, labels)
    assert {r.score for r in quality_classifier.score_quality(docs, weights).collect()} == {0.5}
    assert quality_classifier.score_quality(docs.where(F.lit(False)), weights).isEmpty()


def test_article_blocks_of_labelled_pages(spark):
    """Pages of kinds that the field has not been trained on word for word."""
    model = html_extraction.trained_field()
    right = total = 0
    for page in labelled_pages(60, seed=99):
        blocks = html_extraction.leaf_blocks(page)
        wanted = [int(b.text[0] == MAIN) for b in blocks]
        for b in blocks:
            b.text = b.text.replace(MAIN, "").replace(OTHER, "").strip() or "-"
        found = model.decode([html_extraction.block_features(b) for b in blocks])
        right += sum(a == b for a, b in zip(wanted, found))
        total += len(wanted)
    assert right > 0.95 * total


def test_main_text_of_odd_pages(spark):
    article = "<article><h1>Title &amp; more</h1><p>First  line\n of a long enough story, with words.<p>Second &lt;b&gt; <b>bold</b>text here.</article>"
    page = f"<html><body><nav><ul><li><a href='/'>Home</a></li></ul></nav><script>if (a < b) x('</p>')</script>{article}<footer>&copy; Some site</footer>"
    rows = [(1, None), (2, ""), (3, "  "), (4, page), (5, page), (6, "<<<>>"), (7, "<p" * 2000)]
    found = html_extraction.extract_text(spark.createDataFrame([(i, h, "old") for i, h in rows], "page_id long, html string, text string")).collect()
    text = {r.page_id: r.text for r in found}
    assert text[1] == text[2] == text[3] == ""
    assert text[4] == text[5] == "Title & more\n\nFirst line of a long enough story, with words.\n\nSecond <b> boldtext here."


def test_formulas_and_unclosed_elements_keep_the_article():
    texts = lambda page: [b.text for b in html_extraction.leaf_blocks(page)]
    formula = "<math><mrow><mi>E</mi><mo>=</mo><mi>m</mi><msup><mi>c</mi><mn>2</mn></msup></mrow></math>"
    assert texts(f"<p>Energy is {formula} at rest.</p><p>Next</p>") == ["Energy is E=mc2 at rest.", "Next"]
    for tag in ("svg", "object", "canvas", "select", "noscript", "template", "math"):
        assert texts(f"<p>One</p><{tag} id=a><p>Two</p><{tag}><p>Three</p>") == ["One", "Two", "Three"]
    for tag in ("svg", "object", "canvas", "select", "script", "style"):
        assert texts(f"<p>One</p><{tag}>unseen</{tag}><p>Two</p>") == ["One", "Two"]
    assert texts("<p>One</p><script>x = '<p>Two</p>'") == ["One"]


def test_main_texts_of_stored_pages(spark, data_root):
    """The stored pages keep their article in one element, which gives the wanted text."""
    folder = f"{data_root}/sf0.01"
    pages = {r.page_id: r.html or "" for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    found = queries.main_texts(spark, folder).collect()
    wanted = {i: "\n\n".join(b.text for b in html_extraction.leaf_blocks(h.partition("<article>")[2].partition("</article>")[0])) for i, h in pages.items()}
    assert {r.page_id: r.text for r in found} == wanted


#: An article as sites publish it, with a linked paragraph and a list of links of its own; made up for the tests.
STORY = """<h1>How the river was moved</h1><p>Nobody in the valley had asked for a new river, but in the spring it came anyway, and with it the engineers.</p>
<p><a href="/report">The full report of the commission, published on Monday, lists forty-one reasons for the move.</a></p>
<p>Most of them concern the old bridge, which had stood for three hundred years and could not carry the new trains.</p>
<ul><li><a href="/one">The commission's first letter to the town</a></li><li><a href="/two">The town's answer, which took a year</a></li></ul>
<p>In the end the water decided, as it always had, and the maps were drawn again.</p>"""
MENU = "<nav><ul><li><a href='/'>Home</a></li><li><a href='/news'>News</a></li></ul></nav>"
FOOT = "<footer><p>&copy; 2024 The Valley Paper. All rights reserved.</p></footer>"
SITES = {
    "plain": f"<html><body>{MENU}<article>{STORY}</article>{FOOT}</body></html>",
    "open anchor": f"<html><body><a name=top>{MENU}<article>{STORY}</article>{FOOT}</body></html>",
    "blog software": f"<html><body class='single post comments-open sidebar-right'>{MENU}<div class='entry-content'>{STORY}</div>{FOOT}</body></html>",
    "wrapper with a sidebar": f"<html><body>{MENU}<div class='main has-sidebar'>{STORY}</div>{FOOT}</body></html>",
    "form around the page": f"<html><body><form id='aspnetForm'>{MENU}<div class='content'>{STORY}</div>{FOOT}</form></body></html>",
    "generated names": f"<html><body><div class='css-1x9'>{MENU}<div class='css-8fz'>{STORY}</div><div class='css-k2q'><p>© 2024 The Valley Paper.</p></div></div></body></html>",
    "many comments": f"<html><body>{MENU}<article>{STORY}</article><section id='comments'>"
                     + "<div class='comment'><p>I remember the old bridge well, and I never trusted it, to be honest.</p></div>" * 30 + f"</section>{FOOT}</body></html>",
}


@pytest.fixture(scope="module")
def page_model():
    return html_extraction.trained_field()


@pytest.mark.parametrize("site", SITES)
def test_whole_articles_of_common_sites(page_model, site):
    wanted = "\n\n".join(b.text for b in html_extraction.leaf_blocks(STORY))
    assert html_extraction.main_text(SITES[site], page_model) == wanted


def test_unfinished_tags_take_linear_time(page_model):
    began = time.process_time()
    assert "the end" in " ".join(b.text for b in html_extraction.leaf_blocks("<p>start</p>" + "<a " * 200_000 + "the end"))
    assert time.process_time() - began < 5
