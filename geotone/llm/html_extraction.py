"""Main text of web pages by a linear-chain conditional random field.

A page is a sequence of leaf blocks: stretches of text with no block element inside.
Each block is described by its ancestors' tags, the words in their classes, ids
and roles, and by its text (length, links, punctuation). Elements that hold most of the page
tell nothing about its parts, whatever their names; only the smallest of them counts, as the page's core. The field labels the
whole sequence at once, as an article's blocks stand together; its weights are learned
from labelled pages, and the best labelling is found by the Viterbi algorithm.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotone.llm.labelled_pages import MAIN, OTHER, labelled_pages

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*"|'[^']*')*+|[^>]*)>""", re.S)
NAMED = re.compile(r"""\b(class|id|role|itemprop|aria-label|hidden)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)
HREF = re.compile(r"\bhref\b", re.I)
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Elements whose content holds no tags: without an end tag they reach to the end of the page.
RAW = frozenset("script style textarea title iframe".split())
#: Elements whose content is not text of the page, up to their end tag.
UNSEEN = RAW | frozenset("noscript template svg object select canvas".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that stand in a line of text; every other element starts and ends a block.
INLINE = frozenset("""a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark math meter picture q rp rt ruby
    s samp small span strike strong sub sup time tt u var wbr input
    annotation annotation-xml maction menclose merror mfenced mfrac mi mlabeledtr mmultiscripts mn mo mover mpadded mphantom mprescripts
    mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover none semantics""".split())
#: What an opening tag closes, and the elements that it does not look beyond.
CLOSES = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"}),
          "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
SCOPES = frozenset("body article section main div aside nav header footer td th li table form blockquote".split())


@dataclass
class Element:
    """A block element, its features, and how much text it holds."""

    tag: str
    above: int
    names: frozenset[str]
    size: int = 0


@dataclass
class Block:
    """Text with white space collapsed, how much of it is linked, and its ancestors' features."""

    text: str
    linked: float
    context: frozenset[str] = field(default_factory=frozenset)


def _names(tag: str, attributes: str) -> list[str]:
    """Features of one element: its tag and the words that name it."""
    found = [f"in:{tag}"]
    if attributes:
        for name, value in NAMED.findall(attributes):
            found += [f"name:{w.lower()}" for w in NAME_WORD.findall(value)] if value else [f"has:{name.lower()}"]
    return found


def core_element(elements: list[Element], places: list[int]) -> int:
    """The smallest element with the page's first main heading and half of its text; else with nine tenths; else the page.

    ``places`` are the blocks' elements, in page order.
    """
    def chain(at: int) -> list[int]:
        found = [at]
        while found[-1]:
            found.append(elements[found[-1]].above)
        return found

    for heading in ("h1", "h2"):
        for place in places:
            if elements[place].tag == heading:
                return next(e for e in chain(place) if 2 * elements[e].size >= elements[0].size)
    return max((e for e in range(len(elements)) if 10 * elements[e].size >= 9 * elements[0].size), default=0)


def leaf_blocks(page: str | None) -> list[Block]:
    """The page's blocks of text in order; markup may be broken, unclosed or missing."""
    page = page or ""
    found: list[tuple[int, str, float]] = []
    elements = [Element("", 0, frozenset())]
    stack = [0]
    parts: list[str] = []
    linked = at = 0
    # How many elements are open around the link that the text is in; 0 outside links.
    link = 0
    endless: set[str] = set()

    def end_block() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            found.append((stack[-1], text, min(1.0, linked / len(text))))
        parts.clear()
        linked = 0

    def say(raw: str) -> None:
        nonlocal linked
        text = html.unescape(raw)
        parts.append(text)
        linked += len(text) if link else 0

    def close(depth: int) -> None:
        nonlocal link
        del stack[depth:]
        # A link without an end tag ends with the element that it stands in.
        link = link if link <= depth else 0

    # Past the last ">" there are no tags, only signs that look like the start of one.
    last = page.rfind(">") + 1
    while token := TOKEN.search(page, at, last):
        if token.start() > at:
            say(page[at:token.start()])
        at = token.end()
        closing, tag, attributes = token[1], (token[2] or "").lower(), token[3]
        if not tag:
            if token[0].startswith("<!--") and not token[0].endswith("-->"):
                at = len(page)
            continue
        if tag in UNSEEN and not closing:
            if not (attributes or "").endswith("/") and tag not in endless:
                end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(page, at)
                if end:
                    at = end.end()
                elif tag in RAW:
                    at = len(page)
                else:
                    endless.add(tag)
            continue
        if tag in INLINE:
            if tag == "a":
                link = 0 if closing or not HREF.search(attributes) else len(stack)
            if tag == "br":
                parts.append(" ")
            continue
        end_block()
        if closing:
            for depth in range(len(stack) - 1, 0, -1):
                if elements[stack[depth]].tag == tag:
                    close(depth)
                    break
        elif tag not in VOID:
            closed, stop = CLOSES.get(tag, ({"p"}, SCOPES))
            for depth in range(len(stack) - 1, 0, -1):
                if elements[stack[depth]].tag in closed:
                    close(depth)
                    break
                if elements[stack[depth]].tag in stop:
                    break
            elements.append(Element(tag, stack[-1], frozenset(_names(tag, attributes))))
            stack.append(len(elements) - 1)
    say(page[at:])
    end_block()

    for place, text, _ in found:
        elements[place].size += len(text)
    for element in reversed(elements[1:]):
        elements[element.above].size += element.size
    core = core_element(elements, [place for place, _, _ in found])
    outside, around = {0}, core
    while around:
        outside.add(around)
        around = elements[around].above
    context: list[frozenset[str]] = []
    for number, element in enumerate(elements):
        above = context[element.above] if number else frozenset()
        context.append(frozenset({"in:core"}) if number == core else frozenset() if number in outside else above | element.names)
    return [Block(text, share, context[place] | {f"tag:{elements[place].tag}"}) for place, text, share in found]


def block_features(block: Block) -> list[str]:
    """Names of the features that hold for a block."""
    text = block.text
    return [*block.context, f"length:{len(text).bit_length()}", f"links:{round(3 * block.linked)}", f"ends:{text[-1] if not text[-1].isalnum() else 'a'}",
            *(["sign:copyright"] if "©" in text[:200] else []), *(["has:comma"] if ", " in text else [])]


@dataclass
class ChainField:
    """Weights per feature and label (0 other, 1 article), of steps between labels, and of the first label."""

    weights: dict[str, np.ndarray]
    steps: np.ndarray
    first: np.ndarray

    def emissions(self, described: list[list[str]]) -> np.ndarray:
        none = np.zeros(2)
        return np.array([sum((self.weights.get(f, none) for f in features), none) for features in described])

    def decode(self, described: list[list[str]]) -> list[int]:
        """The best sequence of labels (Viterbi)."""
        if not described:
            return []
        scores = self.emissions(described).tolist()
        (a, b), (c, d) = self.steps.tolist()
        zero, one = (s + f for s, f in zip(scores[0], self.first.tolist()))
        back = []
        for other, article in scores[1:]:
            back.append((int(one + c > zero + a), int(one + d > zero + b)))
            zero, one = max(zero + a, one + c) + other, max(zero + b, one + d) + article
        labels = [int(one > zero)]
        for choice in reversed(back):
            labels.append(choice[labels[-1]])
        return labels[::-1]


def train_field(pages: Iterable[tuple[list[list[str]], list[int]]], epochs: int = 8, rate: float = 0.3, decay: float = 2e-4) -> ChainField:
    """Maximum-likelihood weights by stochastic gradient steps; expectations come from forward and backward sums."""
    pages = [p for p in pages if p[1]]
    model = ChainField({f: np.zeros(2) for d, _ in pages for fs in d for f in fs}, np.zeros((2, 2)), np.zeros(2))
    order = np.random.default_rng(3)
    for epoch in range(epochs):
        step = rate / (1 + epoch)
        for number in order.permutation(len(pages)):
            described, labels = pages[number]
            scores, n = model.emissions(described), len(labels)
            ahead, behind = np.zeros((n, 2)), np.zeros((n, 2))
            ahead[0] = scores[0] + model.first
            for i in range(1, n):
                ahead[i] = scores[i] + np.logaddexp(*(ahead[i - 1][:, None] + model.steps))
            for i in range(n - 2, -1, -1):
                behind[i] = np.logaddexp(*(model.steps + scores[i + 1] + behind[i + 1]).T)
            total = np.logaddexp(*ahead[-1])
            error = np.eye(2)[labels] - np.exp(ahead + behind - total)
            if n > 1:
                pairs = np.exp(ahead[:-1, :, None] + model.steps + (scores + behind)[1:, None, :] - total)
                seen = np.zeros((2, 2))
                np.add.at(seen, (labels[:-1], labels[1:]), 1)
                model.steps += step * (seen - pairs.sum(0)) / n
            model.first += step * error[0] / n
            for features, e in zip(described, error):
                for f in features:
                    w = model.weights[f]
                    w += step * (e / 4 - decay * w)
    return model


def trained_field(pages: Iterable[str] | None = None) -> ChainField:
    """A field trained on pages whose texts are marked; by default on the built-in kinds of pages."""
    examples = []
    for page in labelled_pages() if pages is None else pages:
        blocks = leaf_blocks(page)
        labels = [int(b.text[0] == MAIN) for b in blocks]
        for b in blocks:
            b.text = " ".join(b.text.replace(MAIN, "").replace(OTHER, "").split()) or "-"
        examples.append(([block_features(b) for b in blocks], labels))
    return train_field(examples)


def main_text(page: str | None, model: ChainField) -> str:
    """The article's blocks, joined by an empty line; empty if there is none."""
    blocks = leaf_blocks(page)
    labels = model.decode([block_features(b) for b in blocks])
    return "\n\n".join(b.text for b, label in zip(blocks, labels) if label)


def extract_text(pages: DataFrame, html_col: str = "html", model: ChainField | None = None) -> DataFrame:
    """``pages`` with ``text`` as its last column (an existing one is replaced).

    NULL, empty and blank pages have an empty text. The model is a few hundred
    numbers and travels with the tasks.
    """
    model = model or trained_field()

    @F.pandas_udf("string")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(page, model) for page in batch], dtype=object)

    return pages.withColumn("text", text(F.col(html_col)))
