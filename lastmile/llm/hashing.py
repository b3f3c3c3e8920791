"""Vectorised 64-bit hashes of words, word shingles and character shingles for many texts at once.

All functions take plain lists or arrays and run inside Spark tasks.  Texts
are handled in slices of bounded size, so temporary arrays stay small however
large a batch is; one text is never divided.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

SLICE_CHARS = 1 << 17
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_TABLE = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers: dict[int, np.ndarray] = {}


def slices(texts: Sequence[str], limit: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """(start, end) of runs of texts that hold about ``limit`` characters together, or a single longer text."""
    start = held = 0
    for i, text in enumerate(texts):
        if held and held + len(text) > limit:
            yield start, i
            start, held = i, 0
        held += len(text) + 1
    if start < len(texts):
        yield start, len(texts)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2^64."""
    held = _powers.get(base)
    if held is None or len(held) < n:
        steps = np.full(max(n, SLICE_CHARS * 4), base, dtype=np.uint64)
        steps[0] = 1
        held = _powers[base] = np.multiply.accumulate(steps)
    return held[:n]


def word_hashes(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts in order, and the number of words in each text.

    Words are separated by ASCII white space; A-Z count as a-z.
    """
    encoded = [t.encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b" " + b" ".join(encoded) + b" ", dtype=np.uint8)
    inside = ~_SPACE[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    sums = np.cumsum(_TABLE[_LOWER[data]] * powers(_BASE, len(data)))
    hashes = mix((sums[ends - 1] - sums[starts - 1]) * powers(_INVERSE, len(data))[starts])
    firsts = np.cumsum([1] + [len(e) + 1 for e in encoded])
    return hashes, np.diff(np.searchsorted(starts, firsts))


def word_shingles(texts: Sequence[str], k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``k`` words, and their number in each text.

    A text with fewer words has its whole word sequence as its only shingle,
    and none if it has no word.
    """
    words, counts = word_hashes(texts)
    begins = np.cumsum(counts) - counts
    n = np.where(counts >= k, counts - k + 1, np.minimum(counts, 1))
    at = np.repeat(begins, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    length = np.repeat(np.minimum(counts, k), n)
    padded = np.concatenate([words, np.zeros(k, np.uint64)])
    out = length.astype(np.uint64)
    for j in range(k):
        out = out * np.uint64(_BASE) + np.where(j < length, padded[at + j], np.uint64(0))
    return mix(out), n


def char_shingles(texts: Sequence[str], k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``k`` characters, and their number in each text; a shorter text is one shingle."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    joined = "".join(t + "\0" * k for t in texts).encode("utf-32-le", "surrogatepass")
    codes = np.frombuffer(joined, dtype=np.uint32).astype(np.uint64) + np.uint64(1)
    out, done = codes, 1
    while done < k:
        step = min(done, k - done)
        factor = np.uint64(pow(_BASE, step, 1 << 64))
        out = out[: len(out) - step] * factor + out[step:] if step == done else _append(out, codes, done, step)
        done += step
    begins = np.cumsum(lengths + k) - lengths - k
    n = np.where(lengths >= k, lengths - k + 1, np.minimum(lengths, 1))
    at = np.repeat(begins - np.cumsum(n) + n, n) + np.arange(n.sum())
    return mix(out[at]), n


def _append(out: np.ndarray, codes: np.ndarray, done: int, step: int) -> np.ndarray:
    for j in range(step):
        out = out[:-1] * np.uint64(_BASE) + codes[done + j : done + j + len(out) - 1]
    return out


def distinct(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sets that lie one after another in ``hashes``, each sorted and without repeats, and their sizes."""
    if not len(hashes):
        return hashes, np.zeros(len(counts), np.int64)
    ends = np.cumsum(counts)
    sets = [np.unique(hashes[e - c : e]) for e, c in zip(ends.tolist(), counts.tolist())]
    return np.concatenate(sets), np.fromiter(map(len, sets), np.int64, len(sets))


def digests(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A signed 64-bit value for each set, the same for sets of the same members; 0 for an empty set."""
    out = np.zeros(len(counts), np.uint64)
    filled = counts > 0
    if filled.any():
        begins = (np.cumsum(counts) - counts)[filled]
        spread = mix(hashes ^ np.uint64(0xD6E8FEB86659FD93))
        folded = np.bitwise_xor.reduceat(spread, begins) * np.uint64(_BASE) + np.add.reduceat(hashes, begins)
        out[filled] = mix(folded + counts[filled].astype(np.uint64))
    return out.view(np.int64)


class MinHasher:
    """Band keys of sets: two sets of Jaccard similarity s share a key with probability 1 - (1 - s^rows)^bands."""

    def __init__(self, bands: int, rows: int, seed: int = 7):
        self.bands, self.rows = bands, rows
        self.factors = np.random.default_rng(seed).integers(0, 1 << 31, bands * rows, dtype=np.uint32) * 2 + 1

    def keys(self, hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """A row of ``bands`` 64-bit keys for each set that has members; sets lie one after another in ``hashes``."""
        filled = counts[counts > 0]
        begins = np.cumsum(filled) - filled
        short = (hashes >> np.uint64(32)).astype(np.uint32)
        keys = np.empty((len(filled), self.bands), np.uint64)
        for b in range(self.bands):
            key = np.full(len(filled), b + 1, np.uint64)
            for factor in self.factors[b * self.rows : (b + 1) * self.rows]:
                least = np.minimum.reduceat(short * factor, begins) if len(begins) else np.empty(0, np.uint32)
                key = mix(key * np.uint64(_BASE) + least)
            keys[:, b] = key
        return keys
