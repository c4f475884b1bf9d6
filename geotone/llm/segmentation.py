"""Sampled SentencePiece segmentations without replacement, and decoding.

Every way to cut a text into vocabulary pieces is a path through a lattice, with the
product of its pieces' probabilities as weight. Perturbing all paths' log-probabilities
with Gumbel noise and taking the ``k`` largest draws ``k`` distinct segmentations
without replacement. They are found best-first, without listing the paths: the noise
is drawn for whole sets of paths ("this prefix, then any other piece"), the set
with the largest value holds the next sample, and only that set is split.

Pieces never cross the start of a word, so each distinct word's part of the lattice is
built once and kept for later batches. All documents of a batch advance together in array operations.
Random numbers depend only on the row's key, the sample and the place in the text,
so a rerun or another partitioning gives the same segmentations.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, fields
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
#: Stands for a literal "▁" of the text, which pieces use for a space; no valid text holds it.
LITERAL = "\udc81"
CHUNK = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
#: Characters of texts in a batch (few enough for a processor's cache), and of distinct chunks to remember between batches.
BATCH_CHARS, CHUNK_CHARS = 300_000, 1_000_000
MIXER, STRIDE = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xA0761D6478BD642F)


@dataclass
class Lattice:
    """Pieces that can follow at each character, those of one character together.

    ``chance`` sums to one over a character's pieces, ``upto`` is its running sum.
    A negative ``piece`` is a character to spell in bytes: minus one less its code point.
    """

    begins: np.ndarray
    first: np.ndarray
    choices: np.ndarray
    length: np.ndarray
    piece: np.ndarray
    chance: np.ndarray
    upto: np.ndarray

    def pick(self, node: np.ndarray, point: np.ndarray) -> np.ndarray:
        """For each character, the piece on whose part of [0, 1) the point lies."""
        edge = self.first[node]
        behind = np.flatnonzero(self.upto[edge] < point)
        while len(behind):
            edge[behind] += 1
            behind = behind[self.upto[edge[behind]] < point[behind]]
        return edge

    def allowed(self, node: np.ndarray, banned: np.ndarray) -> np.ndarray:
        """Chances of each character's pieces as rows, 0 for those whose bit is set in ``banned``."""
        number = np.arange(max(1, self.choices[node].max(initial=0)))
        usable = (number < self.choices[node][:, None]) & ((banned[:, None] >> number) & 1 == 0)
        return np.where(usable, self.chance[np.minimum(self.first[node][:, None] + number, len(self.chance) - 1)], 0.0)


@dataclass
class PieceModel:
    """The pieces of a SentencePiece model and their log-probabilities.

    ``levels`` has, per length, hashes of all prefixes of pieces, and the piece that ends there
    (-1: none) with its score. Characters without a piece are spelt in byte pieces.
    """

    texts: list[bytes]
    first_byte: int
    byte_score: float
    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]

    @classmethod
    def load(cls, path: str, ranked: bool = True) -> PieceModel:
        """Read a model file. Unigram models bring probabilities. BPE models only rank their
        pieces (``ranked``), so piece number ``r`` gets one in proportion to ``1 / (r + 10)``."""
        import sentencepiece
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        special = {i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)}
        byte_ids = [i for i in ids if model.is_byte(i)]
        if len(byte_ids) != 256:
            raise ValueError("the model needs byte pieces to spell unknown characters")
        words = [i for i in ids if i not in special and not model.is_byte(i)]
        texts = [b"" if i in special else model.id_to_piece(i).replace(SPACE, " ").encode() for i in ids]
        for value, i in enumerate(byte_ids):
            texts[i] = bytes([value])
        odds = {i: 1 / (r + 10) if ranked else np.exp(model.get_score(i)) for r, i in enumerate(words)}
        total = sum(odds.values())
        known: list[dict[int, tuple[int, float]]] = [{} for _ in range(max(len(model.id_to_piece(i)) for i in words))]
        for i in words:
            h, piece = 0, model.id_to_piece(i)
            for depth, c in enumerate(piece):
                h = (h * int(MIXER) + ord(c) + 1) % (1 << 64)
                known[depth].setdefault(h, (-1, -np.inf))
            known[len(piece) - 1][h] = (i, float(np.log(odds[i] / total)))
        levels = []
        for level in known:
            keys = sorted(level)
            levels.append((np.array(keys, np.uint64), np.array([level[k][0] for k in keys], np.int32),
                           np.array([level[k][1] for k in keys])))
        return cls(texts, byte_ids[0], float(np.log(min(odds.values()) / total) - 2), levels)

    def lattice(self, chunks: list[str]) -> Lattice:
        """All pieces that can follow at each character of the chunks, with their chances."""
        points = np.frombuffer("".join(chunks).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        lengths = np.array([len(c) for c in chunks])
        ends = np.cumsum(lengths)
        left = np.repeat(ends, lengths) - np.arange(len(points))
        at, h = np.arange(len(points)), np.zeros(len(points), np.uint64)
        single = np.zeros(len(points), bool)
        found = []
        for depth, (keys, ids, scores) in enumerate(self.levels):
            inside = left[at] > depth
            at, h = at[inside], h[inside]
            h = h * MIXER + (points[at + depth] + 1).astype(np.uint64)
            row = np.minimum(np.searchsorted(keys, h), len(keys) - 1)
            known = keys[row] == h
            at, h, row = at[known], h[known], row[known]
            whole = ids[row] >= 0
            found.append((at[whole], np.full(whole.sum(), depth + 1), ids[row[whole]], scores[row[whole]]))
            if depth == 0:
                single[at[whole]] = True
        spelt = np.flatnonzero(~single)
        size = 1 + sum((points[spelt] > most).astype(int) for most in (0x7F, 0x7FF, 0xFFFF))
        found.append((spelt, np.ones(len(spelt), int), -1 - points[spelt], self.byte_score * size))
        start, length, piece, score = (np.concatenate(x) for x in zip(*found))
        # Characters by distance from their chunk's end; long pieces, the likelier ones, first.
        order = np.argsort((left[start] * len(points) + start) * (len(self.levels) + 1) - length)
        start, length, piece, score = start[order], length[order], piece[order].astype(np.int32), score[order]
        first = np.flatnonzero(np.diff(start, prepend=-1))
        bounds = np.searchsorted(left[start[first]], np.arange(1, left.max(initial=0) + 2))
        finish = np.zeros(len(points) + 1)
        after = np.where(left[start] == length, len(points), start + length)
        edge = np.append(first, len(start))
        for begin, end in zip(bounds[:-1], bounds[1:]):
            a, b = edge[begin], edge[end]
            score[a:b] += finish[after[a:b]]
            finish[start[first[begin:end]]] = np.logaddexp.reduceat(score[a:b], first[begin:end] - a)
        chance = np.exp(score - finish[start])
        upto = np.cumsum(chance)
        count = np.diff(edge)
        upto -= np.repeat(upto[first] - chance[first], count)
        upto[edge[1:] - 1] = 1.0
        at_char, choices = np.zeros(len(points), np.int32), np.zeros(len(points), np.int32)
        at_char[start[first]], choices[start[first]] = first, count
        return Lattice(ends - lengths, at_char, choices, length.astype(np.int32), piece, chance, upto)

    def decode(self, ids) -> str:
        """The text that a segmentation spells."""
        return b"".join([self.texts[i] for i in ids]).decode("utf-8", "replace")[1:]


class GrowingArray:
    """Values that are added to at the end; room doubles, so each value is copied about twice at most."""

    def __init__(self, kind: type):
        self.room, self.size = np.empty(1024, kind), 0

    def add(self, values: np.ndarray) -> np.ndarray:
        """All values so far, the new ones last."""
        begin, self.size = self.size, self.size + len(values)
        if self.size > len(self.room):
            grown = np.empty(max(2 * len(self.room), self.size), self.room.dtype)
            grown[:begin] = self.room[:begin]
            self.room = grown
        self.room[begin:self.size] = values
        return self.room[:self.size]


class KnownChunks:
    """Chunks met so far, numbered, and their lattice; each is worked out once.

    Past ``CHUNK_CHARS`` characters all are forgotten, which bounds memory.
    """

    def __init__(self, model: PieceModel):
        self.model, self.numbers = model, defaultdict(count().__next__)
        self.spans, self.lattice, self.columns = np.empty(0, np.int64), None, {}

    def learn(self, chunks: list[str]) -> None:
        """Put the characters of new chunks behind those known."""
        new = self.model.lattice(chunks)
        if self.lattice:
            new.begins += len(self.lattice.first)
            new.first += np.int32(len(self.lattice.piece))
        for column in [f.name for f in fields(Lattice)]:
            values = getattr(new, column)
            setattr(new, column, self.columns.setdefault(column, GrowingArray(values.dtype)).add(values))
        self.lattice = new
        self.spans = np.append(self.spans, [len(c) for c in chunks])

    def look_up(self, texts: list[str]) -> np.ndarray:
        """Numbers of all chunks of the texts, in order."""
        if self.spans.sum() > CHUNK_CHARS:
            self.__init__(self.model)
        before, chunks = len(self.numbers), []
        for text in texts:
            chunks += map(self.numbers.__getitem__, CHUNK.findall(SPACE + text.replace(SPACE, LITERAL).replace(" ", SPACE)))
        if new := list(islice(self.numbers, before, None)):
            self.learn(new)
        return np.array(chunks)


def _chance(seeds: np.ndarray, stream: int) -> np.ndarray:
    """Uniform numbers in (0, 1), one per seed and stream."""
    x = seeds + np.uint64(stream * 0xD1B54A32D192ED03 % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)).astype(np.float64) * 2.0 ** -53 + 2.0 ** -54


def sample_batch(known: KnownChunks, texts: list[str], keys: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Up to ``k`` segmentations of each non-empty text: row number, rank, log-probability,
    log inclusion, number of pieces, and all pieces in that order."""
    chunk = known.look_up(texts)
    words, span = known.lattice, known.spans[chunk]
    word_at = np.cumsum(span) - span
    sizes = np.array([len(t) + 1 for t in texts])
    doc_at = np.cumsum(sizes) - sizes
    total, docs = int(sizes.sum()), len(texts)
    doc = np.repeat(np.arange(docs, dtype=np.int32), sizes)
    # From a place in the batch's text to the same character of its word in the lattice.
    node = np.repeat((words.begins[chunk] - word_at).astype(np.int32), span)
    node += np.arange(total, dtype=np.int32)
    starts = np.zeros(total + 1, bool)
    starts[word_at] = starts[total] = True
    keys = (keys.astype(np.uint64) ^ (keys.astype(np.uint64) >> np.uint64(29))) * MIXER - doc_at.astype(np.uint64) * STRIDE

    def chances(at: np.ndarray, stream: int) -> np.ndarray:
        return _chance(keys[doc[at]] + at.astype(np.uint64) * STRIDE, stream)

    def walk(path: np.ndarray, at: np.ndarray, sample: int) -> None:
        """Go on from ``at`` to the ends of the words, choosing pieces by their chances."""
        while len(at):
            edge = words.pick(node[at], chances(at, 2 * sample))
            path[at] = edge + 1
            at = at + words.length[edge]
            at = at[~starts[at]]

    samples, active = [], np.ones(docs, bool)
    limit = -np.log(-np.log(chances(doc_at, 2 * k + 2)))
    branch, banned = np.full(docs, -1), np.zeros(docs, np.int64)
    path = np.zeros(total, np.int32)
    walk(path, word_at, 0)
    for sample in range(k):
        at = np.flatnonzero(path)
        of, edge = doc[at], path[at] - 1
        p = words.chance[edge]
        logs = np.log(p)
        sums = np.cumsum(logs)
        first = np.flatnonzero(np.diff(of, prepend=-1))
        before = np.zeros(docs)
        before[of[first]] = sums[first] - logs[first]
        likely = np.full(docs, np.nan)
        likely[of[first]] = np.add.reduceat(logs, first) if len(first) else 0.0
        # The rest: paths that agree up to here and then take a piece that is not banned.
        bans = np.int64(1) << (edge - words.first[node[at]]).astype(np.int64)
        rest = 1 - p
        forks = at == branch[of]
        bans[forks] |= banned[of[forks]]
        rest[forks] = words.allowed(node[at[forks]], bans[forks]).sum(axis=1)
        with np.errstate(divide="ignore"):
            mass = sums - logs - before[of] + np.log(np.where(rest > 1e-14, rest, 0.0))
        value = -np.logaddexp(-limit[of], np.log(-np.log(chances(at, 2 * sample + 1))) - mass)
        value[at < branch[of]] = -np.inf
        samples.append({"edge": edge, "at": at, "of": of, "first": first, "value": value, "bans": bans,
                        "likely": likely, "active": active})
        best, source, pick = np.full(docs, -np.inf), np.full(docs, -1), np.zeros(docs, np.int64)
        for number, s in enumerate(samples):
            top = np.maximum.reduceat(s["value"], s["first"]) if len(s["first"]) else np.empty(0)
            here = s["of"][s["first"]]
            better = top > best[here]
            best[here[better]] = top[better]
            source[here[better]] = number
        for number, s in enumerate(samples):
            hit = np.flatnonzero((source[s["of"]] == number) & (s["value"] == best[s["of"]]))
            pick[s["of"][hit[::-1]]] = hit[::-1]
        if sample + 1 == k:
            break
        active = source >= 0
        path, limit = np.zeros(total, np.int32), best
        branch = np.full(docs, total)
        for number, s in enumerate(samples):
            mine = np.flatnonzero(source == number)
            branch[mine], banned[mine] = s["at"][pick[mine]], s["bans"][pick[mine]]
            s["value"][pick[mine]] = -np.inf
            kept = (source[s["of"]] == number) & (s["at"] < branch[s["of"]])
            path[s["at"][kept]] = s["edge"][kept] + 1
        fork = branch[active]
        sums = np.cumsum(words.allowed(node[fork], banned[active]), axis=1)
        point = chances(fork, 2 * (k + sample) + 5) * sums[:, -1]
        edge = words.first[node[fork]] + (sums < point[:, None]).sum(axis=1)
        path[fork] = edge + 1
        onward = fork + words.length[edge]
        walk(path, np.concatenate([onward[~starts[onward]], word_at[word_at > branch[doc[word_at]]]]), sample + 1)

    made = []
    for rank, s in enumerate(samples):
        rows = np.flatnonzero(s["active"])
        ids = words.piece[s["edge"]]
        spelt = np.flatnonzero(ids < 0)
        points = -1 - ids[spelt]
        letters = [chr(c).encode("utf-8", "surrogatepass") for c in np.where(points == ord(LITERAL), ord(SPACE), points)]
        size = np.ones(len(ids), np.int64)
        size[spelt] = [len(b) for b in letters]
        ids = np.repeat(ids, size)
        ids[ids < 0] = np.frombuffer(b"".join(letters), np.uint8).astype(np.int32) + known.model.first_byte
        pieces = np.bincount(s["of"], weights=size, minlength=docs).astype(np.int64)[rows]
        gap = s["likely"][rows] - best[rows]
        with np.errstate(over="ignore", divide="ignore"):
            included = np.where(gap < -30, gap, np.log(-np.expm1(-np.exp(np.minimum(gap, 700)))))
        made.append((rows, np.full(len(rows), rank + 1), s["likely"][rows], included, pieces, ids))
    return tuple(np.concatenate(x) for x in zip(*made))


def sample_segmentations(docs: DataFrame, model_path: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                         k: int = 2, seed: int = 0) -> DataFrame:
    """``doc_id, sample, log_prob, log_inclusion, pieces``: up to ``k`` rows per document.

    Samples are distinct and come in falling order of perturbed probability.
    ``log_prob`` is the segmentation's share of all of the text's segmentations;
    ``log_inclusion`` its chance to be among the ``k`` given the next-best perturbed value.
    A text with fewer segmentations has fewer rows. NULL and empty texts have one
    row without pieces. Rows with the same key and text, NULL keys too, get the same
    samples. The model file is read here, once; by default it is ``piece_bpe_32k.model`` in
    the folder that TOKENIZER_DIR names.
    """
    model = PieceModel.load(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    # Plain values: executors need no installed copy of this package to read them.
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))
    kind = dict(docs.dtypes)[id_col]

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = KnownChunks(PieceModel(**shared.value))
        for batch in batches:
            texts, keys = batch["text"].to_pylist(), batch["key"].to_numpy(zero_copy_only=False)
            begin = 0
            while begin < len(texts):
                end, size = begin, 0
                while end < len(texts) and (end == begin or size + len(texts[end]) <= BATCH_CHARS):
                    size += len(texts[end])
                    end += 1
                rows = np.array([i for i in range(begin, end) if texts[i]], np.int64)
                blank = np.array([i for i in range(begin, end) if not texts[i]], np.int64)
                at, rank, likely, included, count, ids = (
                    sample_batch(known, [texts[i] for i in rows], keys[rows], k) if len(rows)
                    else (np.empty(0, np.int64),) * 2 + (np.empty(0),) * 2 + (np.empty(0, np.int64),) * 2)
                at = np.concatenate([rows[at], blank])
                pad = np.zeros(len(blank))
                offsets = np.concatenate([[0], np.cumsum(np.concatenate([count, pad.astype(np.int64)]))])
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].take(pa.array(at)), pa.array(np.concatenate([rank, pad + 1]).astype(np.int32)),
                    pa.array(np.concatenate([likely, pad])), pa.array(np.concatenate([included, pad])),
                    pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids.astype(np.int32)))],
                    ["doc_id", "sample", "log_prob", "log_inclusion", "pieces"])
                begin = end

    keyed = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"),
                        F.xxhash64(F.lit(seed), F.col(id_col)).alias("key"))
    return keyed.mapInArrow(sample, f"doc_id {kind}, sample int, log_prob double, log_inclusion double, pieces array<int>")
