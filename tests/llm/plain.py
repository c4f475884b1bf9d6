"""Plain-Python versions of what the text operators count and link, for comparison."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def lowered_words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def remainder(doc_id: int, divisor: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % divisor


def base_scores(docs: dict[int, str | None]) -> dict[int, tuple]:
    """n_tokens, n_known, train_tokens and base_score per document; ``None`` stands for the end token."""
    tokens = {d: [*lowered_words(t), None] for d, t in docs.items()}
    counts = Counter(t for d, ts in tokens.items() if remainder(d, 7) != 2 for t in ts)
    total = sum(counts.values())
    score = lambda t: math.log10((counts[t] + 1) / (total + len(counts) + 1))
    return {d: (len(ts), sum(t in counts for t in ts), total, sum(map(score, ts))) for d, ts in tokens.items()}


def fingerprint(text: str | None, size: int = 3) -> int:
    words = lowered_words(text)
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(ids: list[int], links: list[tuple[int, int]]) -> dict[int, int]:
    """Least id reachable from each id."""
    near = defaultdict(set)
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    root: dict[int, int] = {}
    for start in sorted(ids):
        todo = [start]
        while todo:
            if (node := todo.pop()) not in root:
                root[node] = start
                todo += near[node]
    return root


def linked_documents(docs: dict[int, str | None], max_bits: int = 3) -> dict[int, tuple[str, int]]:
    """Fingerprint and component per document, every pair compared."""
    ids = list(docs)
    prints = np.array([fingerprint(docs[d]) for d in ids], np.uint64)
    links = [(ids[i], ids[j]) for i in range(len(ids))
             for j in np.flatnonzero(np.bitwise_count(prints[i] ^ prints) <= max_bits)]
    root = components(ids, links)
    return {d: (f"{int(p):016x}", root[d]) for d, p in zip(ids, prints)}


def secret_spans(text: str | None) -> dict[str, list[tuple[int, int]]]:
    """Spans of the three basic kinds."""
    text = text or ""
    return {
        "assign": [m.span() for m in ASSIGN.finditer(text) if len(m[2]) >= 6],
        "access": [m.span() for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20],
        "hex": [m.span() for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]}


def secret_row(text: str | None) -> tuple:
    found = secret_spans(text)
    spans = sorted((s, k, e) for k, kind in enumerate(found) for s, e in found[kind])
    joined = ",".join(f"{list(found)[k]}:{s}:{e}" for s, k, e in spans)
    return (*map(len, found.values()), hashlib.sha256(joined.encode()).hexdigest())


def quality_counts(text: str | None) -> tuple:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and the fixed rules' verdict."""
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    repeated = len({i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)})
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated,
            len(words) < 10 or 100 * repeated > 20 * len(words))


def linked_vectors(rows: list[tuple]) -> dict[int, set[int]]:
    """Ids that each vector of ``(vec_id, vector, label)`` links with, every pair of a label compared."""
    links: dict[int, set[int]] = {r[0]: set() for r in rows}
    groups = defaultdict(list)
    for vec_id, vector, label in rows:
        if label is not None and vector and all(x is not None and math.isfinite(x) for x in vector) and any(vector):
            groups[label, len(vector)].append((vec_id, np.array(vector, float)))
    for members in groups.values():
        unit = np.array([v / np.linalg.norm(v) for _, v in members])
        for i, j in zip(*np.nonzero(unit @ unit.T >= 0.98)):
            if i != j:
                links[members[i][0]].add(members[j][0])
    return links


def collocations(docs: list[tuple[str | None, str | None]], threshold: int, most: int = 2000) -> list[tuple]:
    """lang, rank, phrase, a, l, r, n, score for (language, text) rows."""
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in docs:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    rows = []
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if len(p) > 1 and a >= threshold}
        longer = Counter()
        for p, a in frequent.items():
            for part in {p[i:j] for i in range(len(p)) for j in range(i + 2, len(p) + 1)} - {p}:
                longer[part] = max(longer[part], a)
        scored = []
        for p, a in frequent.items():
            if longer[p] < a:
                cut = min((1000 * a * totals[lang] // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-cut[0], -a, " ".join(p).encode(), found[p[:cut[1]]], found[p[cut[1]:]]))
        rows += [(lang, i + 1, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:most])]
    return sorted(rows)


def runs(words: list) -> list[tuple[int, int, int]]:
    """start, length, period of every maximal stretch of at least 12 words and two periods."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(12, 2 * period):
                found.setdefault((start, end - start + period), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())
