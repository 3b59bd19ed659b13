"""The operators' results computed the slow and obvious way, for small tables."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
A_TO_Z = {i: i + 32 for i in range(65, 91)}


def statistics(text):
    text = text or ""
    words = WORD.findall(text)
    triples = list(zip(words, words[1:], words[2:]))
    counts = Counter(triples)
    repeated = {i + k for i, t in enumerate(triples) if counts[t] > 1 for k in range(3)}
    lines, seen, dup = text.split("\n"), set(), 0
    for line in lines:
        if WORD.search(line):
            dup += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(repeated)


def fingerprint(text, shingle=3):
    words = WORD.findall((text or "").translate(A_TO_Z))
    if not words:
        return 0
    parts = [" ".join(words[i : i + shingle]) for i in range(len(words) - shingle + 1)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints: dict[int, int], radius=2):
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if label[b] < label[a] and (prints[a] ^ prints[b]).bit_count() <= radius:
                    label[a], changed = label[b], True
    return label


def repeated_words(docs: dict[int, str | None], window=50):
    """doc_id -> (words, removed, checksum of what is left)."""
    words = {i: WORD.findall(t or "") for i, t in docs.items()}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][k : k + window]), i)
    out = {}
    for i, w in words.items():
        gone = {k + j for k in range(len(w) - window + 1) if first[tuple(w[k : k + window])] < i for j in range(window)}
        left = " ".join(x for k, x in enumerate(w) if k not in gone)
        out[i] = (len(w), len(gone), hashlib.sha256(left.encode()).hexdigest())
    return out


def benchmark_hits(docs, items, window=10):
    """doc_id -> (words, words hit, ids of the items that occur)."""
    by_words = defaultdict(set)
    for item, text in items.items():
        w = LOWER_WORD.findall((text or "").translate(A_TO_Z))
        n = min(window, len(w))
        for k in range(len(w) - n + 1 if n else 0):
            by_words[tuple(w[k : k + n])].add(str(item))
    out = {}
    for i, text in docs.items():
        w = LOWER_WORD.findall((text or "").translate(A_TO_Z))
        hit, found = set(), set()
        for n in {len(x) for x in by_words}:
            for k in range(len(w) - n + 1):
                if tuple(w[k : k + n]) in by_words:
                    hit |= set(range(k, k + n))
                    found |= by_words[tuple(w[k : k + n])]
        out[i] = (len(w), len(hit), sorted(found))
    return out
