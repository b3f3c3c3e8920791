"""Split texts into subword pieces at random, the same way each time for the same row, and join them again."""

from __future__ import annotations

from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastmile.llm.hashing import mix, powers, slices
from lastmile.llm.texts import map_texts

CHARS_TOGETHER = 1 << 19
_BASE = 0xD1342543DE82EF95
_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP, _UNIT = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


@dataclass(frozen=True)
class Vocabulary:
    """Pieces with a blank for the word mark, their log weights, and the ids of the 256 single bytes."""

    ids: dict[str, int]
    weights: dict[str, float]
    byte_ids: list[int]
    contents: list[bytes]


def read_vocabulary(model_file: str) -> Vocabulary:
    """The vocabulary of a SentencePiece model with byte fallback.

    A model whose scores are merge ranks states no probabilities; its pieces get
    weights that fall with the rank, as word frequencies do.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    n = model.get_piece_size()
    scores = [model.get_score(i) for i in range(n)]
    ranked = all(float(s).is_integer() for s in scores)
    ids, weights, byte_ids, contents = {}, {}, [0] * 256, [b""] * n
    for i in range(n):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            value = int(piece[1:-1], 16)
            byte_ids[value], contents[i] = i, bytes([value])
        elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
            piece = piece.replace("▁", " ")
            ids[piece], contents[i] = i, piece.encode()
            weights[piece] = -log(2 - scores[i]) if ranked else scores[i]
    return Vocabulary(ids, weights, byte_ids, contents)


class Sampler:
    """Draws segmentations of many texts together by forward filtering and backward sampling.

    No piece continues past a blank that follows another character, nor across
    a line feed, so a text's lattice falls apart into words.  Each distinct word
    of a batch is filtered once; all its occurrences are then sampled together,
    one piece per step from the end.
    """

    def __init__(self, vocabulary: Vocabulary, sharpness: float):
        if any(" " in piece.lstrip(" ") or "\n" in piece and piece != "\n" for piece in vocabulary.ids):
            raise ValueError("pieces must not continue past a blank or line feed")
        # All beginnings of pieces, so that a search can stop where no piece goes on.
        heads = sorted({piece[:n] for piece in vocabulary.ids for n in range(1, len(piece) + 1)})
        codes, at = _codes(heads)
        keys = _span(_sums(codes), at[:-1], np.diff(at))
        order = np.argsort(keys)
        self.keys = keys[order]
        self.ids = np.array([vocabulary.ids.get(p, -1) for p in heads])[order]
        self.weights = sharpness * np.array([vocabulary.weights.get(p, 0.0) for p in heads])[order]
        self.maybe = np.zeros(1 << 21, bool)
        self.maybe[self.keys >> np.uint64(43)] = True
        self.unknown = -20.0 * sharpness
        self.n_ids = len(vocabulary.contents)
        self.byte_ids = np.array(vocabulary.byte_ids, np.int64)

    def _edges(self, codes: np.ndarray, sums: np.ndarray, at: np.ndarray, rest: np.ndarray) -> tuple[np.ndarray, ...]:
        """All pieces in the lattices of the words whose characters lie at ``at``: state before, length, piece, weight."""
        found, states, length = [], np.arange(len(at)), 1
        while len(states):
            keys = _span(sums, at[states], length)
            likely = np.flatnonzero(self.maybe[keys >> np.uint64(43)])
            place = np.minimum(np.searchsorted(self.keys, keys[likely]), len(self.keys) - 1)
            going = self.keys[place] == keys[likely]
            states, place = states[likely[going]], place[going]
            whole = self.ids[place] >= 0
            ended, place = states[whole], place[whole]
            found.append((ended, np.full(len(ended), length), self.ids[place], self.weights[place]))
            if length == 1:
                single = np.ones(len(at), bool)
                single[ended] = False
                lone = np.flatnonzero(single)
                found.append((lone, np.ones(len(lone), np.int64), self.n_ids + codes[at[lone]].astype(np.int64), np.full(len(lone), self.unknown)))
            length += 1
            states = states[rest[states] >= length]
        return tuple(np.concatenate(part) for part in zip(*found, strict=True))

    def encode(self, texts: list[str], seeds: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Sampled piece ids of all texts in a row, and the number of pieces of each."""
        codes, bounds = _codes([" " + t for t in texts])
        sums = _sums(codes)
        blank, line = codes == 32, codes == 10
        begins = line.copy()
        begins[1:] |= (blank[1:] & ~blank[:-1]) | line[:-1]
        begins[bounds[:-1]] = True
        starts = np.flatnonzero(begins)
        lengths = np.diff(np.append(starts, len(codes)))
        _, first, word = np.unique(_span(sums, starts, lengths), return_index=True, return_inverse=True)

        # Characters of the distinct words, one state before each.
        size = lengths[first]
        offset = np.cumsum(size) - size
        inner = np.arange(size.sum()) - np.repeat(offset, size)
        before, length, piece, weight = self._edges(codes, sums, np.repeat(starts[first], size) + inner, np.repeat(size, size) - inner)
        after = before + length
        step = inner[before] + length
        order = np.argsort(step * (len(inner) + 1) + after, kind="stable")
        before, after, piece, weight, step = before[order], after[order], piece[order], weight[order], step[order]
        opens = np.flatnonzero(np.append(True, (after[1:] != after[:-1]) | (step[1:] != step[:-1])))
        group = np.zeros(len(after), np.int64)
        group[opens[1:]] = 1
        group = np.cumsum(group)
        # A word's end is no state of its own: it is named by the state of its last character.
        ends = np.full(len(inner) + 1, -1)
        ends[after[opens] - 1] = np.arange(len(opens))
        came = np.where(inner[before] > 0, ends[before - 1], -1)
        total = np.append(np.zeros(len(opens)), 0.0)
        chance = np.empty(len(after))
        levels = np.flatnonzero(np.append(True, step[opens][1:] != step[opens][:-1]))
        for a, b in zip(levels, np.append(levels[1:], len(opens)), strict=True):
            low, high = opens[a], opens[b] if b < len(opens) else len(after)
            value, own = total[came[low:high]] + weight[low:high], group[low:high] - a
            top = np.maximum.reduceat(value, opens[a:b] - low)
            part = np.exp(value - top[own])
            whole = np.add.reduceat(part, opens[a:b] - low)
            total[a:b] = top + np.log(whole)
            chance[low:high] = part / whole[own]
        summed = np.cumsum(chance)
        closes = np.append(opens[1:], len(after)) - 1
        keys = group + np.minimum(summed - np.append(0.0, summed[closes[:-1]])[group], 1.0)
        keys[closes] = np.arange(1, len(opens) + 1)

        state = ends[offset + size - 1][word]
        counts = np.diff(np.searchsorted(starts, bounds))
        place = np.arange(len(state)) - np.repeat(np.cumsum(counts) - counts, counts)
        seed = mix(np.repeat(np.array(seeds, np.int64).view(np.uint64), counts) + place.astype(np.uint64) * _UNIT)
        steps, active, taken = [], np.arange(len(state)), np.zeros(len(state), np.int64)
        while len(active):
            seed[active] += _STEP
            drawn = ((mix(seed[active]) >> np.uint64(12)) + np.uint64(1)) * 2.0**-52
            edge = np.searchsorted(keys, state[active] + drawn)
            steps.append((active, piece[edge]))
            taken[active] += 1
            state[active] = came[edge]
            active = active[state[active] >= 0]
        last, out = np.cumsum(taken) - 1, np.empty(taken.sum(), np.int64)
        for i, (where, chosen) in enumerate(steps):
            out[last[where] - i] = chosen
        return self._with_bytes(out, np.add.reduceat(taken, np.cumsum(counts) - counts))

    def _with_bytes(self, pieces: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters outside the vocabulary by the pieces of their bytes."""
        lone = np.flatnonzero(pieces >= self.n_ids)
        if not len(lone):
            return pieces.astype(np.int32), counts
        values, inverse = np.unique(pieces[lone], return_inverse=True)
        encoded = [chr(v - self.n_ids).encode("utf-8", "surrogatepass") for v in values.tolist()]
        sizes = np.ones(len(pieces), np.int64)
        sizes[lone] = np.array([len(e) for e in encoded])[inverse]
        out = np.repeat(pieces, sizes)
        at = (np.cumsum(sizes) - sizes)[lone]
        for i in range(4):
            has = sizes[lone] > i
            table = np.array([self.byte_ids[e[i]] if len(e) > i else 0 for e in encoded])
            out[at[has] + i] = table[inverse[has]]
        ends = np.cumsum(counts)
        return out.astype(np.int32), np.add.reduceat(sizes, ends - counts)


def _codes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts in a row, and where each begins, with the end."""
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    return codes, np.concatenate([[0], np.cumsum([len(t) for t in texts], dtype=np.int64)])


def _sums(codes: np.ndarray) -> np.ndarray:
    """Running sums of a polynomial over the characters, from which every span's hash follows."""
    spread = mix(codes.astype(np.uint64) + _UNIT)
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(spread * powers(_BASE, len(codes)))])


def _span(sums: np.ndarray, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
    """64-bit hashes of spans, the same wherever they stand."""
    return mix((sums[start + length] - sums[start]) * powers(_INVERSE, len(sums))[start])


def decode(pieces: list[int], contents: list[bytes]) -> str:
    """The text that pieces stand for."""
    return b"".join(map(contents.__getitem__, pieces)).decode("utf-8", "surrogatepass")[1:]


_samplers: dict[tuple[int, float], Sampler] = {}


def sample_pieces(documents: DataFrame, vocabulary: Vocabulary, sharpness: float = 1.0, seed: int = 0) -> DataFrame:
    """A segmentation of every whole text, drawn by its probability under the piece weights.

    A larger ``sharpness`` prefers likely segmentations more.  The draw depends
    only on the text, ``doc_id`` and ``seed``, not on how rows are partitioned.
    Returns (doc_id, pieces, n_pieces, lossless), one row per input row;
    ``lossless`` tells that decoding gave back the text exactly.  Characters
    outside the vocabulary become bytes.  A null text has null pieces.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)
    name = (id(shared), sharpness)

    def compute(texts: list[str | None], seeds: list[int]) -> tuple:
        if name not in _samplers:
            _samplers.clear()
            _samplers[name] = Sampler(shared.value, sharpness)
        sampler, contents = _samplers[name], shared.value.contents
        ids, counts, same = [], [], []
        texts_or_empty = [t or "" for t in texts]
        for start, stop in slices(texts_or_empty, CHARS_TOGETHER):
            part = texts_or_empty[start:stop]
            found, sizes = sampler.encode(part, seeds[start:stop])
            ids.append(found)
            counts.append(sizes)
            listed, end = found.tolist(), 0
            for text, size in zip(part, sizes.tolist(), strict=True):
                same.append(decode(listed[end : end + size], contents) == text)
                end += size
        sizes = np.concatenate([[0], *counts]).astype(np.int64)
        missing = np.array([t is None for t in texts])
        lists = pa.ListArray.from_arrays(
            pa.array(np.cumsum(sizes).astype(np.int32)), pa.array(np.concatenate([np.empty(0, np.int32), *ids])), mask=pa.array(missing, pa.bool_())
        )
        nulled = lambda values: [None if gone else v for v, gone in zip(values, missing.tolist(), strict=True)]
        return lists, nulled(sizes[1:].tolist()), nulled(same)

    added = "pieces array<int>, n_pieces int, lossless boolean"
    return map_texts(documents, F.col("text"), ["doc_id"], added, compute, [F.xxhash64("doc_id", F.lit(seed))])


def join_pieces(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """(doc_id, text) from (doc_id, pieces); null stays null."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary.contents)
    compute = lambda rows: [[None if r is None else decode(r, shared.value) for r in rows]]
    return map_texts(encoded, F.col("pieces"), ["doc_id"], "text string", compute)

