"""Merkle proofs against a tree that plain Python builds."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from lastmile.llm.merkle import fold_proof, merkle_proofs, row_digest


def h(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root over some nodes, and each one's siblings from bottom to top."""
    siblings, under, at = [[] for _ in nodes], [[i] for i in range(len(nodes))], list(nodes)
    while len(at) > 1:
        above, below = [], []
        for i in range(0, len(at), 8):
            run = at[i : i + 8]
            for j, members in enumerate(under[i : i + 8]):
                for m in members:
                    siblings[m] += run[:j] + run[j + 1 :]
            above.append(h(*run))
            below.append(sum(under[i : i + 8], []))
        at, under = above, below
    return at[0], siblings


def expected(rows: list[tuple]) -> list[tuple]:
    leaf = lambda row: h(*("-" if x is None else f"{len(str(x).encode())}:{x}" for x in row))
    by_lang: dict = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        by_lang.setdefault(row[1], []).append(row)
    langs = sorted(by_lang, key=lambda x: (x is not None, (x or "").encode()))
    grown = [tree([leaf(r) for r in by_lang[x]]) for x in langs]
    root, over = tree([r for r, _ in grown]) if rows else (None, [])
    return [
        (row[0], leaf(row), subroot, root, h(*below, *above))
        for lang, (subroot, siblings), above in zip(langs, grown, over, strict=True)
        for row, below in zip(by_lang[lang], siblings, strict=True)
    ]


CASES = {
    "many groups": [(i, f"l{i % 83 % 70}", f"text {i}") for i in range(900)] + [(None, None, None)] * 9 + [(4, "É", "é"), (4, "", "")],
    "a deep tree and lone rows": [(i, "en", str(i % 50)) for i in range(0, 1400, 2)] + [(1, "de", "x"), (3, None, "y")],
    "one group": [(i, "en", None) for i in range(9)],
    "one row": [(7, "en", "text")],
    "no rows": [],
}


@pytest.mark.parametrize("case", CASES)
def test_proofs_equal_plain_trees(spark, case):
    rows = CASES[case]
    table = spark.createDataFrame(rows, "doc_id long, lang string, text string").repartition(5).selectExpr("*", "1 as size", "2 as digest")
    values = [F.col(c) for c in ("doc_id", "lang", "text")]
    proofs = merkle_proofs(table, row_digest(*values))
    folded = fold_proof(F.col("leaf"), F.col("proof")).alias("folded")
    siblings = F.sha2(F.concat_ws("", F.flatten(F.transform("proof", lambda s: F.array(s["left"], s["right"])))), 256)
    found = proofs.select("doc_id", "leaf", "subroot", "root", siblings.alias("siblings"), folded).collect()
    key = lambda r: (r[0] or -1, r[1:])
    assert sorted((tuple(r)[:5] for r in found), key=key) == sorted(expected(rows), key=key)
    assert all(r.folded == r.root for r in found)
