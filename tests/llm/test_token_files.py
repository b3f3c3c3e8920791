"""Token tables give back exactly what a tokenizer makes of whole texts."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from lastmile.llm import token_files

ODD = [None, "", " ", "  ", "a  b", "a   b", "a \n b", "x \n", "\n  x", "don't we'll", "é 漢字 𝒳", "w   x", "<|endoftext|> a<|endoftext|>", "word " * 4000, "y" * 9000]


@pytest.fixture
def tokenizer_file() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


def test_planes_round_trip():
    rng = np.random.default_rng(1)
    for n in (0, 1, 7, 8, 9, token_files.BLOCK_IDS, token_files.BLOCK_IDS * 2 + 13):
        ids = rng.integers(0, 1 << 32, n, dtype=np.uint32)
        for kind in ("bytes", "bits"):
            assert (token_files.from_planes(token_files.to_planes(ids, kind), n, kind) == ids).all()


def test_words_one_by_one_equal_the_whole_text(tokenizer_file, monkeypatch):
    monkeypatch.setattr(token_files, "WORDS_KEPT", 50)
    rng = random.Random(2)
    texts = [t or "" for t in ODD]
    texts += ["".join(rng.choice([" ", " ", "\n", "\t", " ", "'s", "1", "é", "ab", ".", "\x1c", "\x85"]) for _ in range(30)) for _ in range(3000)]
    encoder = token_files.WordEncoder(tokenizer_file)
    encoder.tokenizer.encode_special_tokens = True
    for text, whole in zip(texts, encoder.tokenizer.encode_batch(texts, add_special_tokens=False), strict=True):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == whole.ids


@pytest.mark.parametrize("kind", ["bytes", "bits"])
def test_stored_documents_come_back_in_order(spark, scratch_dir, tokenizer_file, kind):
    rows = [(i * 7 % 60, text) for i, text in enumerate(ODD * 3)] + [(None, "no id")] * 40 + [(5, "again")] * 3
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as first", "2 as ids")
    path = f"{scratch_dir}/tokens"
    token_files.write_tokens(docs.repartition(5), tokenizer_file, path, kind=kind, chunk_ids=700)
    found = sorted(token_files.read_tokens(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == [None] * 40 + sorted(i for i, _ in rows if i is not None)
    assert [r.start for r in found] == np.cumsum([0, *(r.n_tokens for r in found)])[:-1].tolist()
    tokenizer = token_files.WordEncoder(tokenizer_file).tokenizer
    tokenizer.encode_special_tokens = True
    expected = sorted((i or 0, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]) for i, text in rows)
    assert sorted((r.doc_id or 0, np.frombuffer(r.ids, "<u4").tolist()) for r in found) == expected
    index = token_files.token_index(spark, path).collect()
    assert sorted((r.start, r.n_tokens) for r in index) == [(r.start, r.n_tokens) for r in found]


def test_an_empty_table_gives_an_empty_one(spark, scratch_dir, tokenizer_file):
    path = f"{scratch_dir}/tokens"
    token_files.write_tokens(spark.createDataFrame([], "doc_id long, text string"), tokenizer_file, path)
    assert token_files.read_tokens(spark, path).isEmpty() and token_files.token_index(spark, path).isEmpty()
