"""Ranked search against scores that plain Python works out for every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from lastmile.llm import lexical_search
from lastmile.llm.lexical_search import search_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCUMENTS, ITEMS = "doc_id long, text string, item_id long, score string", "item_id long, text string, rank int"


def terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(documents: list[tuple], items: list[tuple], top: int) -> list[tuple]:
    counts = [(doc_id, Counter(terms(text))) for doc_id, text, *_ in documents]
    filled, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    out = []
    for item_id, text, *_ in items:
        scored = []
        for doc_id, c in counts:
            m = 50 + 50 * c.total() * filled // total if total else 0
            weight = lambda t: math.floor(1000 * math.log((2 * filled + 2) / (2 * holding[t] + 1)))
            score = sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in set(terms(text)) if c[t])
            if score > 0:
                scored.append((-score, doc_id is None, doc_id or 0, doc_id))
        out += [(item_id, rank, x[3], -x[0]) for rank, x in enumerate(sorted(scored)[:top], 1)]
    return out


def made_up(seed: int) -> tuple[list[tuple], list[tuple]]:
    """Invented texts with common and rare words, copies, repeated rows and odd texts."""
    rng = random.Random(seed)
    word = lambda: f"w{int(rng.paretovariate(0.7)) % 3000}"
    texts = [" ".join(word() for _ in range(rng.randint(1, 90))) for _ in range(700)]
    texts += texts[:150] + ["", None, "...", "É É é straße", "ONE one-two_one", "x " * 5000]
    documents = [(i * 3 % 1000, text, 1, "x") for i, text in enumerate(texts)] + [(None, texts[0], None, None)] * 2 + [(9, texts[1], 1, "x")] * 2
    items = [(i, text, 1) for i, text in enumerate([*texts[:12], "é one", "nowhere", "", None, " ".join(texts[20:60])])]
    return documents, items


@pytest.mark.parametrize(("leaf_rows", "block_chars"), [(256, 250_000), (8, 900)])
def test_answers_equal_scores_of_all_documents(spark, monkeypatch, leaf_rows, block_chars):
    monkeypatch.setattr(lexical_search, "BLOCK_CHARS", block_chars)
    documents, items = made_up(leaf_rows)
    found = search_documents(spark.createDataFrame(documents, DOCUMENTS).repartition(3), spark.createDataFrame(items + items[:2], ITEMS), 20)
    assert sorted(map(tuple, found.collect()), key=lambda r: r[:2]) == expected(documents, items, 20)


def test_a_tree_finds_what_scoring_all_rows_finds(monkeypatch):
    import numpy as np

    monkeypatch.setattr(lexical_search, "LEAF_ROWS", 4)
    rng = np.random.default_rng(3)
    # Made-up clusters of rows, so that whole balls can be left out.
    dense = np.repeat(rng.integers(0, 10**10, (20, 40)) * (rng.random((20, 40)) < 0.2), 30, axis=0)
    dense += rng.integers(0, 1000, dense.shape) * (dense > 0)
    row, term = np.nonzero(dense)
    tree = lexical_search.BallTree(lexical_search.Vectors(np.bincount(row, minlength=600), term, dense[row, term]), np.arange(600), 40)
    visited = 0
    for _ in range(50):
        query = rng.choice(40, 5, replace=False)
        found = lexical_search.Best(10)
        offer, seen = found.offer, []
        found.offer = lambda scores, ids: (seen.append(len(ids)), offer(scores, ids))
        tree.search(query, found)
        scores = dense[:, query].sum(1)
        best = [i for i in np.lexsort((np.arange(600), -scores)) if scores[i] > 0][:10]
        assert found.ids.tolist() == best
        visited += sum(seen)
    assert visited < 0.5 * 50 * 600


def test_empty_tables(spark):
    documents, items = spark.createDataFrame([], DOCUMENTS), spark.createDataFrame([(1, "a", 1)], ITEMS)
    assert search_documents(documents, items).isEmpty()
    assert search_documents(spark.createDataFrame([(1, "a", 1, "x")], DOCUMENTS), items.limit(0)).isEmpty()
