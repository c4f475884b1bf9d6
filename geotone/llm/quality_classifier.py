"""Text quality by logistic regression over hashed word n-grams.

Words, word pairs and the words' shapes (case and punctuation) are hashed into a
fixed number of weights; a word that repeats the one before it has a feature of its
own. A document is a sparse vector of its features' counts, scaled to unit
length, and its score is the logistic of a sparse dot product. The weights are trained with follow-the-
regularised-leader updates, one document at a time, on a bounded sample of
labelled documents; scoring runs over all documents in parallel.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 20
#: Labelled documents to train on at most (in expectation); their texts are read whole.
TRAINING_DOCS = 12_000


LETTERS = ((re.compile("[^\\W\\d_]*[a-zà-öø-ÿ][^\\W\\d_]*"), "a"), (re.compile("[^\\W\\d_]{2,}"), "A"), (re.compile("\\d+"), "0"))


def word_hashes(word: str) -> tuple[int, int]:
    """Hash of the word and of its shape: runs of letters and of digits become one sign."""
    shape = word
    for run, sign in LETTERS:
        shape = run.sub(sign, shape)
    return zlib.crc32(word.encode("utf-8", "replace")), zlib.crc32(b"shape " + shape[:8].encode("utf-8", "replace"))


def features(text: str | None, seen: dict[str, tuple[int, int]], bits: int = BITS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct feature numbers and their values for one text (empty without words).

    ``seen`` remembers word hashes between texts.
    """
    words = (text or "").split()
    if not words:
        return np.empty(0, np.int64), np.empty(0)
    for w in words:
        if w not in seen:
            seen[w] = word_hashes(w)
    ones, shapes = np.array([seen[w] for w in words], np.int64).T
    pairs = np.where(ones[:-1] == ones[1:], 1, ones[:-1] * 0x9E3779B1 + ones[1:])
    hashed = np.concatenate([ones, shapes, pairs ^ (pairs >> 29)]) & ((1 << bits) - 1)
    found, counts = np.unique(hashed, return_counts=True)
    values = np.log1p(counts)
    return found, values / np.sqrt(values @ values)


def train_ftrl(rows: Iterable[tuple[np.ndarray, np.ndarray, int]], bits: int = BITS, alpha: float = 10.0,
               beta: float = 1.0, l1: float = 0.02, l2: float = 0.1, epochs: int = 4,
               zero_weight: float = 3.0) -> np.ndarray:
    """Weights of one logistic model, the bias last, by per-coordinate FTRL-proximal steps.

    A document of label 0 counts ``zero_weight`` times, as those are the rarer ones.
    """
    size = (1 << bits) + 1
    z, n = np.zeros(size), np.zeros(size)

    def weight(i: np.ndarray) -> np.ndarray:
        pull = z[i]
        return np.where(np.abs(pull) <= l1, 0.0, (np.sign(pull) * l1 - pull) / ((beta + np.sqrt(n[i])) / alpha + l2))

    rows = [(np.append(i, size - 1), np.append(x, 1.0), y) for i, x, y in rows]
    for _ in range(epochs):
        for i, x, y in rows:
            w = weight(i)
            slope = (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - y) * x * (1.0 if y else zero_weight)
            step = (np.sqrt(n[i] + slope * slope) - np.sqrt(n[i])) / alpha
            z[i] += slope - step * w
            n[i] += slope * slope
    return weight(np.arange(size)).astype(np.float32)


def train_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", most_docs: int = TRAINING_DOCS, bits: int = BITS) -> np.ndarray:
    """Weights learned from ``labels`` (id and 0/1 label) and the texts they name.

    With more than ``most_docs`` labels, a sample by id hash of about that size is
    used, whole texts each. Rows without a label or text are left out; with no
    labelled row at all every weight is 0 and every score 0.5.
    """
    known = labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("int").alias("label")).where("label in (0, 1)")
    rate = min(1.0, most_docs / max(1, known.count()))
    known = known.where(F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.lit(1_000_000)) < int(rate * 1_000_000))
    # At most about ``most_docs`` rows of two numbers each.
    sample = (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).where(F.col("text").isNotNull())
              .join(F.broadcast(known), "doc_id"))

    def vectors(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict[str, tuple[int, int]] = {}
        for frame in frames:
            made = [features(t, seen, bits) for t in frame["text"]]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "label": frame["label"],
                                "at": [i.astype(np.int32).tobytes() for i, _ in made],
                                "value": [x.astype(np.float32).tobytes() for _, x in made]})

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["label", "doc_id"]).sample(frac=1, random_state=7)
        rows = [(np.frombuffer(i, np.int32), np.frombuffer(x, np.float32), int(y))
                for i, x, y in zip(group["at"], group["value"], group["label"])]
        return pd.DataFrame({"weights": [train_ftrl(rows, bits).tobytes()]})

    # The one group is the bounded sample.
    fitted = (sample.mapInPandas(vectors, "doc_id long, label int, at binary, value binary")
              .groupBy().applyInPandas(fit, "weights binary").first())
    return np.frombuffer(fitted["weights"], np.float32) if fitted else np.zeros((1 << bits) + 1, np.float32)


def score_quality(docs: DataFrame, weights: np.ndarray, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability of label 1, as its last column.

    Whole texts are scored. NULL, empty and blank texts have no features, so they
    get the score of the bias alone. An existing ``score`` column is replaced.
    """
    bits = (len(weights) - 1).bit_length() - 1
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model, seen = shared.value, {}
        for texts in batches:
            if len(seen) > 300_000:
                seen.clear()
            sums = []
            for text in texts:
                at, value = features(text, seen, bits)
                sums.append(float(model[at] @ value + model[-1]))
            yield pd.Series(1 / (1 + np.exp(-np.clip(np.array(sums, float), -35, 35))))

    return docs.withColumn("score", score(F.col(text_col)))
