"""Stages from documents to training sequences on tables whose ids are missing or repeated."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline


def made_up_text(seed: int, words: int = 120) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(words))


@pytest.mark.parametrize("from_files", [True, False])
def test_rows_without_an_id_of_their_own_are_judged_one_by_one(spark, scratch_dir, from_files):
    # Invented texts: good ones, near copies and repeated rows of some, and one that is too short.
    good, other, third = made_up_text(1), made_up_text(2), made_up_text(3)
    rows = [(None, good), (None, f"{good} end"), (None, other), (None, "too short"), (7, third), (7, third), (7, third), (7, "short too"), (8, f"{third} end")]
    spark.createDataFrame([(7, 1)], "doc_id long, quality int").write.parquet(f"{scratch_dir}/labels.parquet")
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    if from_files:
        docs.repartition(3).write.parquet(f"{scratch_dir}/documents.parquet")
        docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    passed = corpus_pipeline.quality(spark, docs, scratch_dir)
    assert passed.columns == docs.columns
    assert Counter(map(tuple, passed.collect())) == Counter(r for r in rows if "short" not in r[1])
    left = [tuple(r) for r in corpus_pipeline.near_copies(spark, passed, scratch_dir).collect()]
    assert len(left) == 3 and (None, other) in left and (7, third) in left
    assert sum(text.startswith(good) for _, text in left) == 1


@pytest.mark.parametrize("empty", [False, True])
def test_all_stages_with_columns_of_any_name(spark, scratch_dir, empty):
    # Invented texts: good ones, one with a mail address, a near copy, a document of repeated lines, and a short one.
    texts = [made_up_text(i) for i in range(6)]
    rows = [*texts[:5], f"{texts[5]} jo@example.com", f"{texts[0]} end", f"{texts[1]}\n{texts[2]}", "too short", None]
    names = ["n_lines", "n_dropped", "kept", "row", "node", "size", "component_id", "line", "n_words", "start", "cluster", "length", "quality", "a.b"]
    docs = spark.createDataFrame([(i, text, "s") for i, text in enumerate(rows)][: 0 if empty else None], "doc_id long, text string, source string")
    docs.selectExpr("*", *[f"doc_id as `{name}`" for name in names]).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(0, 1)], "doc_id long, quality int").write.parquet(f"{scratch_dir}/labels.parquet")
    sequences = corpus_pipeline.run(spark, scratch_dir).collect()
    ids = sorted(piece.doc_id for s in sequences for piece in s.pieces)
    assert ids == ([] if empty else [0, 1, 2, 3, 4, 5])
    held = "".join(s.text for s in sequences)
    assert empty or ("<EMAIL>" in held and "jo@" not in held and all(text in held for text in texts))
