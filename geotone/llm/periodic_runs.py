"""Stretches of a text that repeat the same words over and over.

A run is a stretch of words with a smallest period q, at least two periods and twelve
words long, that can't be extended. To find runs of every period without comparing
all distances, each document is searched at doubling scales. At scale S a short block of words
stands every S words; a run with a period of about S to 2 S holds such a block, and the same
block again one period later. Where a block occurs again in the window that follows it is a convolution:
the sum of squared differences between block and window, taken at every offset at once, is
zero exactly at the block's occurrences. Sums are taken modulo a prime by a number-theoretic
transform, so nothing is rounded. Each occurrence's distance is then extended to both sides, word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LEAST_WORDS = 12
#: 7 * 2 ** 20 + 1: prime, with roots of unity for the window sizes, and small enough that sums of WINDOW products are exact in doubles.
PRIME = 7_340_033
GENERATOR = 3
WINDOW = 64
BLOCK = 16
#: Words that a task searches at a time; longer documents are searched alone.
BATCH_WORDS = 200_000
#: Offsets compared at a time.
CELLS = 1 << 21


def reduced(x: np.ndarray) -> np.ndarray:
    """Whole numbers below 2 ** 53 modulo ``PRIME``, or ``PRIME`` more or less."""
    return x - PRIME * np.floor(x * (1 / PRIME))


def transform(size: int, sign: int) -> np.ndarray:
    """Matrix of the number-theoretic transform of ``size`` values; its inverse, unscaled, for sign -1."""
    root = pow(GENERATOR, (PRIME - 1) // size, PRIME)
    powers = np.array([pow(root, sign * k % size, PRIME) for k in range(size)], float)
    return powers[np.outer(np.arange(size), np.arange(size)) % size]


FORWARD, BACKWARD = transform(WINDOW, 1), transform(WINDOW, -1)
INVERSE = BACKWARD * pow(WINDOW, -1, PRIME) % PRIME


def scales(longest: int) -> Iterator[tuple[int, int, int, int]]:
    """``stride, block, least, most``: blocks that every run with a period from ``least`` to ``most`` holds.

    Words that equal the one a period later fill at least a period, and 12 words less a period, so a block of b words
    every S words lies among them if that is at least S + b - 1.
    """
    yield 2, 4, 1, 6
    stride = 4
    while 2 * (least := stride + min(stride, BLOCK) - 1) <= longest:
        yield stride, min(stride, BLOCK), least, 2 * stride + min(2 * stride, BLOCK) - 2
        stride *= 2


def next_gaps(words: np.ndarray, last: np.ndarray) -> np.ndarray:
    """How many words later each word occurs again before ``last``; more than all words if it doesn't."""
    order = np.argsort(words, kind="stable")
    gap = np.full(len(words), len(words) + 1)
    again = np.flatnonzero(words[order[1:]] == words[order[:-1]])
    gap[order[again]] = order[again + 1] - order[again]
    return np.where(np.arange(len(words)) + gap < last, gap, len(words) + 1)


def occurrences(values: np.ndarray, starts: np.ndarray, block: int, least: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and distance of every block that occurs again ``least`` to ``most`` words later (or seems to, modulo ``PRIME``)."""
    room = WINDOW - block + 1
    chunks = least + room * np.arange((most - least) // room + 1)
    at = np.minimum(starts[:, None, None] + chunks[:, None] + np.arange(WINDOW), len(values) - 1)
    windows, blocks = values[at], values[starts[:, None] + np.arange(block)]
    product = reduced(reduced(windows @ FORWARD) * reduced(blocks @ BACKWARD[:block])[:, None])
    crossed = reduced(product @ INVERSE[:, :room])
    squares = np.cumsum(reduced(windows * windows), axis=2)
    squares[:, :, block:] -= squares[:, :, :-block].copy()
    distance = squares[:, :, block - 1:] + reduced(blocks * blocks).sum(axis=1)[:, None, None] - 2 * crossed
    row, chunk, offset = np.nonzero(distance == PRIME * np.rint(distance * (1 / PRIME)))
    return starts[row], chunks[chunk] + offset


def common_length(a: np.ndarray, b: np.ndarray) -> int:
    """How many first values of two arrays are equal."""
    done, step = 0, 64
    most = min(len(a), len(b))
    while done < most:
        differs = np.flatnonzero(a[done:done + step][:most - done] != b[done:done + step][:most - done])
        if len(differs):
            return done + int(differs[0])
        done, step = done + step, 4 * step
    return most


def find_runs(words: np.ndarray, ends: np.ndarray) -> list[tuple[int, int, int]]:
    """``start, length, period`` of every run, in that order.

    ``words`` are the numbered words of one or more documents, ``ends`` where each document ends.
    """
    begins = np.concatenate([[0], ends[:-1]])
    document = np.repeat(np.arange(len(ends)), ends - begins)
    found: dict[tuple[int, int], int] = {}
    # Per place, a run found before: its period and end. What repeats at a multiple of its period is the same run.
    period, until = np.full(len(words), len(words) + 1), np.zeros(len(words), np.int64)
    lengths, values = (ends - begins)[document], (words % PRIME).astype(float)
    # gaps[i]: the longest gap before one of the ``wide`` words from i on occurs again.
    gaps, wide = next_gaps(words, ends[document]), 1
    for stride, block, least, most in scales(int((ends - begins).max(initial=0))):
        starts = np.arange(0, len(words) - block + 1, stride)
        while wide < block:
            gaps, wide = np.maximum(gaps[:-wide], gaps[wide:]), 2 * wide
        # A block can't occur in a window that lacks one of its words.
        starts = starts[gaps[starts] <= most]
        # Inside a run with a shorter period, a block occurs at multiples of that only.
        starts = starts[(period[starts] > block) | (until[starts] < starts + most + block)]
        starts = starts[(starts + least + block <= ends[document[starts]]) & (lengths[starts] >= max(LEAST_WORDS, 2 * least))]
        fresh = []
        batch = max(1, CELLS // (most - least + WINDOW))
        for i in range(0, len(starts), batch):
            at, distance = occurrences(values, starts[i:i + batch], block, least, most)
            last = ends[document[at]]
            good = (distance <= most) & (at + distance + block <= last) & (2 * distance <= lengths[at])
            good &= (distance % period[at] != 0) | (at + distance + block > until[at])
            at, distance, last = at[good], distance[good], last[good]
            # Equal words reach at least ``half`` words beyond the block on one side: look at a few of them first.
            half = (np.maximum(distance, LEAST_WORDS - distance) - block + 1) // 2
            first = begins[document[at]]
            left, right = at - half >= first, at + block + half + distance <= last
            for part in (1, 2, 4, 8):
                step = half // part
                before, after = np.maximum(at - step, 0), np.minimum(at + block - 1 + step, len(words) - 1 - distance)
                left &= words[before] == words[before + distance]
                right &= words[after] == words[after + distance]
            good = left | right
            fresh.append(np.stack([distance[good], at[good], first[good], last[good]]))
        fresh = np.concatenate(fresh, axis=1) if fresh else np.empty((4, 0), np.int64)
        known_distance, known_end = 0, 0
        for distance, at, first, last in fresh[:, np.lexsort(fresh[1::-1])].T.tolist():
            if distance == known_distance and at < known_end:
                continue
            ahead = common_length(words[at:last - distance], words[at + distance:last])
            back = common_length(words[first:at][::-1], words[first + distance:at + distance][::-1])
            known_distance, known_end = distance, at + ahead
            start, length = at - back, back + ahead + distance
            if length >= max(LEAST_WORDS, 2 * distance):
                found[start, length] = min(distance, found.get((start, length), distance))
                new = until[start:start + length] < start + length
                period[start:start + length][new], until[start:start + length][new] = distance, start + length
    return sorted((start, length, distance) for (start, length), distance in found.items())


def text_runs(texts: list[str]) -> list[tuple[int, list[tuple[int, int, int]], str]]:
    """Per text: its number of words, its runs, and its words without those that a run repeats, joined by single spaces."""
    numbers: dict[bytes, int] = {}
    split = [text.encode("utf-8", "replace").split() for text in texts]
    ends = np.cumsum([len(words) for words in split], dtype=np.int64)
    words = np.array([numbers.setdefault(word, len(numbers)) for words in split for word in words], np.int64)
    begins = ends - [len(words) for words in split]
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    repeated = np.zeros(len(words), bool)
    for start, length, period in find_runs(words, ends):
        text = int(np.searchsorted(ends, start, "right"))
        runs[text].append((start - int(begins[text]), length, period))
        repeated[start + period:start + length] = True
    kept = (~repeated).tolist()
    return [(len(own), found, b" ".join([w for w, keep in zip(own, kept[begin:end]) if keep] if found else own).decode())
            for found, own, begin, end in zip(runs, split, begins.tolist(), ends.tolist())]


def periodic_runs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``runs`` (``start, length, period`` by start, then period) and ``collapsed`` in place of the text.

    Words are what stands between ASCII white space, numbered from 0. ``collapsed`` keeps the first period of
    every run and all words outside runs. NULL, empty and blank texts have no words and no runs. Repeated rows keep
    their own rows; an empty table gives an empty one. Existing columns of the three names are replaced.
    """
    made = pa.schema([("n_words", pa.int64()), ("collapsed", pa.string()),
                      ("runs", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])))])
    others = [c for c in docs.columns if c not in (text_col, *made.names)]
    added = StructType.fromDDL("n_words long, collapsed string, runs array<struct<start: long, length: long, period: long>>")
    schema = StructType(docs.select(*others).schema.fields + added.fields)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text or "" for text in batch.column(batch.num_columns - 1).to_pylist()]
            begin = 0
            while begin < len(texts):
                end, size = begin + 1, len(texts[begin])
                while end < len(texts) and size + len(texts[end]) <= 6 * BATCH_WORDS:
                    size += len(texts[end])
                    end += 1
                found = text_runs(texts[begin:end])
                rows = [{"n_words": n, "collapsed": text, "runs": [dict(zip(("start", "length", "period"), r)) for r in runs]}
                        for n, runs, text in found]
                new = pa.RecordBatch.from_pylist(rows, made)
                yield pa.RecordBatch.from_arrays([*batch.slice(begin, end - begin).columns[:-1], *new.columns], [*others, *made.names])
                begin = end

    return docs.select(*others, F.col(text_col)).mapInArrow(search, schema)
