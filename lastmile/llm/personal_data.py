"""Find and mask personal data and credentials in whole texts.

Patterns find what has a fixed form.  A skip-chain conditional random field
finds credentials that have none: its nodes are the spans that patterns fixed,
all long tokens of letters and digits, and whatever the text names as a
credential, of any length and alphabet, wherever it stands.  Neighbours are
linked, and so are occurrences of the same or a similar token however far apart.
What the text names as a password once is thus recognised wherever it returns.
A word that the corpus uses all the time is no password, even after "secret:".
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastmile.llm.hashing import slices, word_hashes
from lastmile.llm.texts import map_texts

KINDS = ("email", "ip", "card", "phone", "secret")
OTHER = len(KINDS)
_SECRET = KINDS.index("secret")
_CANDIDATE = re.compile(r"[0-9@]")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile(r"[^0-9]+")
_TOKEN = re.compile(r"(?<![A-Za-z0-9_+/=-])(?=[A-Za-z_+/=-]*[0-9])(?=[0-9_+/=-]*[A-Za-z])[A-Za-z0-9_+/=-]{16,}+")
_NAME = r"(?:token|secret|passw(?:or)?d|pwd|api[_-]?key|access[_-]?key)"
_NAMED = re.compile(
    _NAME + r"[\"']?[ \t]*[:=]+>?[ \t]*"
    r"(?:\"([^\"\n]+)\"|'([^'\n]+)'|[\"']?([^\s\"']*[^\s\"'.,;:)\]}>]))",
    re.IGNORECASE,
)
_NAMES = ("token", "secret", "passw", "pwd", "key")
_WORD = re.compile(r"[^\W_]+")
_FORM = re.compile(r"[^a-z0-9]+")
#: What calls or looks something up, or is such a name itself, is program text and not the credential.
_LOOKED_UP = re.compile(r"[A-Za-z_][\w.]*[(\[]|" + _NAME + r"\Z", re.IGNORECASE)
Span = tuple[int, int, int]

WORD_CELLS = 1 << 18
#: A word is ordinary from one occurrence in so many words on; a cell of rare words gets about a thirteenth of that.
ORDINARY_ONE_IN = 20_000


def _word_cells(texts: list[str]) -> np.ndarray:
    """The cell of every word, by which its occurrences are counted in a table of fixed size."""
    return (word_hashes(texts)[0] >> np.uint64(64 - 18)).astype(np.int64)


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def fixed_spans(text: str) -> list[Span]:
    """(start, kind, end) of emails, IPv4 addresses, payment cards and international phone numbers, by start."""
    spans, free = [], 0
    if not _CANDIDATE.search(text):
        return spans
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            spans.append((start, 0, m.end()))
            free = m.end()
    for m in _IP.finditer(text):
        if all(len(part := g.lstrip("0")) <= 3 and int(part or 0) <= 255 for g in m.groups()):
            spans.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = _DIGITS.sub("", m[0]) if len(m[0]) < 40 else ""
        if 14 <= len(digits) <= 19 and _luhn(digits):
            spans.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 10 <= len(_DIGITS.sub("", m[0])) <= 15:
            spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def _named_values(text: str) -> list[tuple[int, int]]:
    """Where the text names something as a credential, up to its closing quote or the next white space.

    What has neither letters nor digits, or calls a function, is mere syntax.
    """
    lower = text.lower()
    if not any(name in lower for name in _NAMES):
        return []
    found = [(m.span(m.lastindex), m.lastindex) for m in _NAMED.finditer(text)]
    return [(s, e) for (s, e), quoted in found if _WORD.search(text, s, e) and (quoted < 3 or not _LOOKED_UP.match(text, s, e))]


def _credentials(text: str, ordinary: np.ndarray | None) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the values that the text names as credentials, then of their other occurrences as whole words.

    Words of letters alone that ``ordinary`` marks are left out.
    """
    named = _named_values(text)
    if ordinary is not None:
        named = [(s, e) for s, e in named if not (text[s:e].isalpha() and ordinary[_word_cells([text[s:e]])[0]])]
    if not named:
        return []
    # Values that begin with the same word are told apart by length and a lookup, not one by one.
    values, lengths = {text[s:e] for s, e in named}, {}
    for value in values:
        word = _WORD.search(value)
        lengths.setdefault(word[0], set()).add((len(value), word.start()))
    lengths = {word: sorted(found, reverse=True) for word, found in lengths.items()}
    taken = bytearray(len(text))
    for s, e in named:
        taken[s:e] = b"\1" * (e - s)
    others = []
    for m in _WORD.finditer(text):
        for length, before in lengths.get(m[0], ()):
            s, e = m.start() - before, m.start() - before + length
            if s >= 0 and text[s:e] in values and not (text[e - 1].isalnum() and text[e : e + 1].isalnum()) and taken.find(1, s, e) < 0:
                taken[s:e] = b"\1" * (e - s)
                others.append((s, OTHER, e))
                break
    return [(s, _SECRET, e) for s, e in named] + others


def _shape(token: str) -> int:
    """The cell of a token by length and alphabet, 0 to 11, or 12 for what is no long token of letters and digits."""
    if not _TOKEN.fullmatch(token):
        return 12
    length = np.searchsorted([24, 36, 48], len(token), side="right")
    return int(length) * 3 + (0 if re.fullmatch(r"[0-9a-f]+", token) else 1 if token.isalnum() else 2)


def nodes_of(text: str, fixed: list[Span], ordinary: np.ndarray | None = None) -> tuple[list[Span], list[int], list[str]]:
    """The graph's nodes by start: spans, shapes (-1 where a pattern fixed the kind) and forms that similar tokens share."""
    nodes = [(s, k, e, -1) for s, k, e in fixed]
    taken = bytearray(len(text))
    for s, _, e in fixed:
        taken[s:e] = b"\1" * (e - s)
    # A credential may hold what looks like a number or address; it is left out only if such spans cover it.
    credentials = [(s, k, e) for s, k, e in _credentials(text, ordinary) if taken.find(0, s, e) >= 0]
    for s, k, e in credentials:
        taken[s:e] = b"\1" * (e - s)
        nodes.append((s, k, e, _shape(text[s:e])))
    for m in _TOKEN.finditer(text) if _CANDIDATE.search(text) else ():
        if taken.find(1, m.start(), m.end()) < 0:
            nodes.append((m.start(), OTHER, m.end(), _shape(m[0])))
    nodes.sort()
    forms = [_FORM.sub("", text[s:e].lower()) or text[s:e] for s, _, e, _ in nodes]
    return [n[:3] for n in nodes], [n[3] for n in nodes], forms


def _returns(kinds: list[int], forms: list[str]) -> list[tuple[int, int]]:
    """The first named credential of each form, or else the form's first node, with every other node of that form."""
    heads: dict[str, int] = {}
    for i, (kind, form) in enumerate(zip(kinds, forms, strict=True)):
        if form not in heads or kind == _SECRET != kinds[heads[form]]:
            heads[form] = i
    return [(heads[form], i) for i, form in enumerate(forms) if heads[form] != i]


class SkipChain:
    """Log potentials of the field, estimated piece by piece from counts over a corpus.

    ``shape[c, k]`` weighs a token of shape c for kind k, ``chain[j, k]`` kinds j
    and k for neighbours.  Tokens of one form are of one kind but for a share of
    ``change``.  They also have one shape, which must not count as new evidence
    each time, so their pull towards equal kinds grows as the kind gets rarer
    among tokens of that shape.
    """

    def __init__(self, counts: dict[tuple[str, int, int], int], change: float = 0.01):
        n = OTHER + 1

        def table(kind: str, rows: int) -> np.ndarray:
            out = np.full((rows, n), 0.5)
            for (k, a, b), count in counts.items():
                if k == kind:
                    out[a, b] += count
            return out

        shape, chain = table("shape", 13), table("chain", n)
        self.shape = np.log(shape / shape.sum(1, keepdims=True))
        lift = lambda t: np.log(t * t.sum() / np.outer(t.sum(1), t.sum(0)))
        # Neighbours say little; one of them alone never outweighs a token's own shape.
        self.chain = np.clip(lift(chain + chain.T), -1, 1)
        self.change = change
        words = np.zeros(WORD_CELLS, np.int64)
        for (k, cell, _), count in counts.items():
            if k == "word":
                words[cell] = count
        self.ordinary = words * ORDINARY_ONE_IN > words.sum()

    def _skip(self, shapes: np.ndarray, returns: np.ndarray) -> np.ndarray:
        """The weight of each pair of kinds for every pair of nodes of one form."""
        # A node without a shape has a fixed kind, whose frequency plays no part.
        rarity = np.where(shapes[:, None] >= 0, -self.shape[shapes], 0) / 2
        equal = np.exp(rarity[returns[:, 0]] + rarity[returns[:, 1]]) * (1 - self.change)
        return np.log(equal[:, :, None] * np.eye(OTHER + 1) + self.change)

    def kinds(self, nodes: list[Span], shapes: list[int], forms: list[str], rounds: int = 20) -> np.ndarray:
        """The likeliest kind of each node, by damped loopy sum-product messages."""
        given = np.array([k for _, k, _ in nodes])
        open_nodes = given == OTHER
        # So low that no number of neighbours and returns overrules a given kind.
        own = np.full((len(nodes), OTHER + 1), -1e9)
        own[np.arange(len(nodes)), given] = 0
        both = [_SECRET, OTHER]
        own[np.ix_(open_nodes, both)] = self.shape[np.array(shapes)[open_nodes]][:, both]
        pairs = [(i, i + 1) for i in range(len(nodes) - 1)]
        returns = np.array(_returns(given.tolist(), forms), dtype=int).reshape(-1, 2)
        ends = np.concatenate([np.array(pairs, dtype=int).reshape(-1, 2), returns])
        weights = np.concatenate([np.repeat(self.chain[None], len(pairs), 0), self._skip(np.array(shapes), returns)])
        source, target = np.concatenate([ends, ends[:, ::-1]]).T
        weights = np.concatenate([weights, weights.transpose(0, 2, 1)])
        back = np.roll(np.arange(len(source)), len(ends))
        messages = np.zeros((len(source), OTHER + 1))
        belief = own.copy()
        for _ in range(rounds if len(source) else 0):
            sent = np.logaddexp.reduce((belief[source] - messages[back])[:, :, None] + weights, axis=1)
            sent -= np.logaddexp.reduce(sent, axis=1, keepdims=True)
            change = np.abs(sent - messages).max()
            messages = 0.5 * messages + 0.5 * sent
            belief = own.copy()
            np.add.at(belief, target, messages)
            if change < 1e-3:
                break
        return np.where(open_nodes, belief.argmax(1), given)


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Counts of shapes, neighbours and words.

    What returns unnamed after a text has named it is no example of either kind,
    nor does it make the word an ordinary one.
    """
    words = np.zeros(WORD_CELLS, np.int64)
    for batch in batches:
        counts: Counter = Counter()
        texts = batch["text"].tolist()
        for start, end in slices(texts):
            words += np.bincount(_word_cells(texts[start:end]), minlength=WORD_CELLS)
        for text in texts:
            for value in {text[s:e] for s, e in _named_values(text)}:
                if value.isalpha():
                    cells = _word_cells([text])
                    cell = _word_cells([value])[0]
                    words[cell] -= (cells == cell).sum()
            nodes, shapes, forms = nodes_of(text, fixed_spans(text))
            named = {form for (_, k, _), form in zip(nodes, forms, strict=True) if k == _SECRET}
            kinds = [None if k == OTHER and form in named else k for (_, k, _), form in zip(nodes, forms, strict=True)]
            counts.update(("shape", s, k) for s, k in zip(shapes, kinds, strict=True) if s >= 0 and k is not None)
            counts.update(("chain", a, b) for a, b in zip(kinds, kinds[1:], strict=False) if a is not None and b is not None)
        yield pd.DataFrame([(*key, n) for key, n in counts.items()], columns=["piece", "a", "b", "n"])
    used = np.flatnonzero(words)
    yield pd.DataFrame({"piece": "word", "a": used, "b": 0, "n": words[used]})


def fit(documents: DataFrame) -> SkipChain:
    """Potentials and ordinary words from all texts; values that a text names as a credential are the examples."""
    texts = documents.select("text").where("text <> ''")
    counts = texts.mapInPandas(_count, "piece string, a int, b int, n long").groupBy("piece", "a", "b").agg(F.sum("n").alias("n"))
    return SkipChain({(r.piece, r.a, r.b): r.n for r in counts.toPandas().itertuples()})


def all_spans(text: str, model: SkipChain) -> tuple[list[Span], list[Span]]:
    """Spans with a fixed form, and those with the field's credentials added; both by start, then kind."""
    fixed = fixed_spans(text)
    nodes, shapes, forms = nodes_of(text, fixed, model.ordinary)
    if len(nodes) == len(fixed):
        return fixed, fixed
    kinds = model.kinds(nodes, shapes, forms).tolist()
    added = [(s, k, e) for (s, _, e), k, shape in zip(nodes, kinds, shapes, strict=True) if k != OTHER and shape >= 0]
    return fixed, sorted(fixed + added)


def _said(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{s}:{e}" for s, k, e in spans)


def find_personal_data(documents: DataFrame, model: SkipChain) -> DataFrame:
    """Where each text holds personal data or credentials.

    Returns (doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans,
    n_secret), one row per input row; a null text counts as empty.  ``spans``
    lists ``kind:start:end`` in code points, by start and then kind;
    ``base_sha256`` is the SHA-256 of the same list without credentials.
    """

    def compute(texts: list[str | None]) -> list[list]:
        rows = []
        for text in texts:
            fixed, spans = all_spans(text or "", model)
            counts = Counter(k for _, k, _ in fixed)
            rows.append([*(counts[k] for k in range(4)), hashlib.sha256(_said(fixed).encode()).hexdigest(), _said(spans), len(spans) - len(fixed)])
        return list(zip(*rows, strict=True)) if rows else [[]] * 7

    added = "n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string, n_secret long"
    return map_texts(documents, F.col("text"), ["doc_id"], added, compute)


def mask_personal_data(documents: DataFrame, model: SkipChain) -> DataFrame:
    """``documents`` with every found span replaced by its kind, as in ``<EMAIL>``; overlapping spans become one."""

    def masked(text: str | None) -> str | None:
        out, at = [], 0
        for start, kind, end in all_spans(text or "", model)[1]:
            if start >= at:
                out += [text[at:start], f"<{KINDS[kind].upper()}>"]
            at = max(at, end)
        return text if not out else "".join([*out, text[at:]])

    row = F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("_row")
    done = map_texts(documents, F.col("text"), [row], "_masked string", lambda texts: [[masked(t) for t in texts]])
    return done.select(*[(F.col("_masked") if c == "text" else F.col(f"_row.`{c}`")).alias(c) for c in documents.columns])
