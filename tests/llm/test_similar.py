"""Line and document similarity against brute force, also with groups larger than one tile."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from lastmile.llm import set_links
from lastmile.llm.chunk_recipes import exact_duplicates
from lastmile.llm.fuzzy_lines import dedup_lines
from lastmile.llm.ngram_join import ngram_join

SCHEMA = "doc_id long, text string, lang string, source string, node long, block string"


def made_up_documents(seed: int = 5) -> list[tuple]:
    """Invented word lists: originals, edited copies of some, repeated rows, and odd texts."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7)))
    rows = []
    for _ in range(40):
        words = [word() for _ in range(rng.randint(30, 120))]
        for copy in range(rng.choice([1, 1, 2, 9])):
            edited = list(words)
            for _ in range(copy and rng.randint(0, 4)):
                edited[rng.randrange(len(edited))] = word()
            rows.append(" ".join(edited))
    rows += ["", None, " \t\n", "one", "One", "two words", "ß é 漢字 𝒳 end", "x " * 3000, "y" * 5000, "y" * 5000]
    rng.shuffle(rows)
    table = [(i * 3, text, "en", "a", i, "b") for i, text in enumerate(rows)]
    return [*table, table[0], (None, rows[1], None, None, None, None)]


def shingles(text: str | None, k: int) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i : i + k]) for i in range(max(1, len(words) - k + 1))) if words else frozenset()


def groups(sets: list[frozenset], percent: int) -> list[int]:
    label = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and label[i] != label[j] and 100 * len(a & b) >= percent * len(a | b):
                label = [label[j] if x == label[i] else x for x in label]
    return label


@pytest.mark.parametrize("members_per_tile", [1_000_000, 150])
def test_ngram_join_equals_brute_force(spark, monkeypatch, members_per_tile):
    monkeypatch.setattr(set_links, "MEMBERS_PER_TILE", members_per_tile)
    rows = made_up_documents()
    sets = [shingles(text, 4) for _, text, *_ in rows]
    label = groups(sets, 85)
    least = {}
    for (doc_id, *_), g in zip(rows, label, strict=True):
        least[g] = min((x for x in (least.get(g), doc_id) if x is not None), default=None)
    expected = Counter((row[0], len(s), least[g]) for row, s, g in zip(rows, sets, label, strict=True))
    assert Counter(map(tuple, ngram_join(spark.createDataFrame(rows, SCHEMA)).collect())) == expected


def test_exact_duplicates_equal_grouping_by_text(spark):
    rows = made_up_documents()
    plain = lambda text: re.sub(r"[\x20\x09-\x0D]+", " ", text or "")
    sizes = Counter(plain(text) for _, text, *_ in rows)
    for r in exact_duplicates(spark.createDataFrame(rows, SCHEMA)).collect():
        text = next(plain(t) for i, t, *_ in rows if i == r.doc_id)
        same = [i for i, t, *_ in rows if plain(t) == text and i is not None]
        assert (r.keep_id, r.group_size, r.kept) == (min(same), sizes[text], r.doc_id == min(same))


def test_one_line_of_each_similar_group_stays(spark):
    line = "the quick brown fox jumps over the lazy dog and runs away from it until the night falls"
    rows = [
        (2, f"own words here\n{line}x\n\nlast", "en", "a", 1, "b"),
        (1, line, "en", "a", 1, "b"),
        (3, f"{line} \n{line}", "en", "a", 1, "b"),
        (4, None, None, None, None, None),
        (None, "last", None, None, None, None),
    ]
    out = {r.doc_id: r for r in dedup_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert out[1].text == line and out[2].text == "own words here\n\nlast"
    assert (out[2].n_lines, out[2].n_dropped, out[3].text, out[3].n_dropped) == (3, 1, "", 2)
    assert out[4].text is None and out[None].text == "" and out[2].node == 1


@pytest.mark.parametrize("members_per_tile", [1_000_000, 400])
def test_lines_stay_as_in_a_comparison_of_all_pairs(spark, monkeypatch, members_per_tile):
    monkeypatch.setattr(set_links, "MEMBERS_PER_TILE", members_per_tile)
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7)))
    lines = []
    for _ in range(25):
        words = [word() for _ in range(rng.randint(3, 60))]
        for copy in range(rng.choice([1, 2, 7])):
            edited = list(words)
            if copy:
                edited[rng.randrange(len(edited))] = word()
            lines.append(" ".join(edited))
    lines += ["short", "short", " short ", "é", "", "漢字" * 40]
    rng.shuffle(lines)
    docs = [(i, "\n".join(lines[i * 3 : i * 3 + 3])) for i in range(-(-len(lines) // 3))]
    places = [(i, n, line.strip()) for i, text in docs for n, line in enumerate(text.split("\n")) if line.strip()]
    runs = lambda line: frozenset(line[i : i + 8] for i in range(max(1, len(line) - 7)))
    label = groups([runs(line) for _, _, line in places], 80)
    first = {}
    for place, g in zip(places, label, strict=True):
        first.setdefault(g, place)
    gone = {place[:2] for place, g in zip(places, label, strict=True) if first[g] != place}
    found = {r.doc_id: r.text for r in dedup_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert found == {i: "\n".join(x for n, x in enumerate(text.split("\n")) if (i, n) not in gone) for i, text in docs}


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert not ngram_join(empty).collect() and not dedup_lines(empty).collect() and not exact_duplicates(empty).collect()
