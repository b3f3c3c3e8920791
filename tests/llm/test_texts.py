"""Operators on single texts: found data, quality, tokens, language, packing and addresses."""

from __future__ import annotations

import os
import random
import re
import time

import numpy as np
import pytest

from lastmile.llm.decision_list import judge_quality, text_statistics
from lastmile.llm.language_id import CELLS, _trigrams, identify_language, learn_letters, page_records
from lastmile.llm.packing import best_fit, pack
from lastmile.llm.personal_data import find_personal_data, fit, fixed_spans, mask_personal_data, nodes_of
from lastmile.llm.quality_model import score_quality
from lastmile.llm.url_filter import filter_urls

ODD = [None, "", " ", "\n\n", "a", "é 漢字 𝒳", "word " * 4000]


def test_fixed_spans_equal_plain_patterns():
    pattern = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
    rng = random.Random(1)
    for _ in range(5000):
        text = "".join(rng.choice(["a", "b-", ".", "@", "1", " ", "é", "%"]) for _ in range(20))
        assert [(s, e) for s, k, e in fixed_spans(text) if k == 0] == [m.span() for m in re.finditer(pattern, text)]


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def test_number_spans_equal_plain_patterns_and_checks():
    digits = lambda text: re.sub("[^0-9]", "", text)
    kinds = {
        1: (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda x: all(int(part) <= 255 for part in x.split("."))),
        2: (r"[0-9]([\x20-]?[0-9])+", lambda x: 14 <= len(digits(x)) <= 19 and luhn(digits(x))),
        3: (r"\+[0-9][\x20().0-9-]+[0-9]", lambda x: 10 <= len(digits(x)) <= 15),
    }
    rng, found = random.Random(6), dict.fromkeys(kinds, 0)
    for _ in range(20_000):
        marks = rng.choice([" -.+()x٣", " -", "."])
        parts = ["1", "4", "25", "0", "256", "9", "33", *marks[:1] * 3]
        text = "".join(rng.choice([*parts, rng.choice(marks)]) for _ in range(rng.choice([8, 16, 30])))
        spans = fixed_spans(text)
        for kind, (pattern, valid) in kinds.items():
            expected = [m.span() for m in re.finditer(pattern, text) if valid(m[0])]
            assert [(s, e) for s, k, e in spans if k == kind] == expected
            found[kind] += len(expected)
    assert min(found.values()) > 100


def test_a_named_credential_is_found_wherever_it_returns(spark):
    # Made-up credentials, addresses and numbers.
    secret = "9f8e7d6c5b4a39281706f5e4d3c2b1a09f8e7d6c"
    texts = [f'token = "{secret}" then {secret} again', "mail jo@example.com or +1 (555) 010-9999", "4111 1111 1111 1111 at 10.0.0.1", *ODD]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = fit(docs)
    found = {r.doc_id: r for r in find_personal_data(docs, model).collect()}
    assert found[0].spans == "secret:9:49,secret:56:96"
    assert (found[1].n_email, found[1].n_phone, found[2].n_card, found[2].n_ip) == (1, 1, 1, 1)
    assert all(found[i].spans == "" for i in range(3, len(texts)))
    masked = {r.doc_id: r.text for r in mask_personal_data(docs, model).collect()}
    assert masked[1] == "mail <EMAIL> or <PHONE>" and masked[0].count("<SECRET>") == 2 and masked[3] is None


@pytest.mark.parametrize("ordinary", [0, 3000])
def test_unnamed_returns_are_found_in_a_large_corpus_too(spark, ordinary):
    # Made-up credentials, and as many ordinary tokens of the same shape as asked for.
    rng = random.Random(4)
    token = lambda: "".join(rng.choice("abcdef") + rng.choice("0123456789") for _ in range(20))
    texts = [f"token = {x} and later" + f" {x} again" * (40 if i == 0 else 1) for i in range(400) for x in [token()]]
    texts += [f"commit {token()} was built" for _ in range(ordinary)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.n_secret for r in find_personal_data(docs, fit(docs)).collect()}
    assert found[0] == 41 and all(found[i] == 2 for i in range(1, 400))
    assert all(found[i] == 0 for i in range(400, len(texts)))


def test_named_credentials_of_any_form_are_masked_everywhere(spark):
    # Made-up passwords and keys.
    texts = {
        "password: Summer2024x. Later Summer2024x, not Summer2024xy": "password: <SECRET>. Later <SECRET>, not Summer2024xy",
        "pwd=hunter and hunter": "pwd=<SECRET> and <SECRET>",
        '{"secret": "größe & co", "b": 1} (größe & co)': '{"secret": "<SECRET>", "b": 1} (<SECRET>)',
        "api_key = 'k-4111 1111 1111 1111-k'": "api_key = '<SECRET>'",
        "if token == x9: mail jo@example.com": "if token == <SECRET>: mail <EMAIL>",
        "the token: { } is empty, Summer2024x": "the token: { } is empty, Summer2024x",
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    masked = {r.doc_id: r.text for r in mask_personal_data(docs, fit(docs)).collect()}
    assert [masked[i] for i in range(len(texts))] == list(texts.values())


def test_ordinary_words_and_program_text_are_no_credentials(spark):
    # Made-up sentences; only the first and the last of the other three hold credentials.
    kept = [
        "The secret: the more you read the better the result",
        "token = next(it)\nwhile token: token = next(it)",
        "password: required, and a field that is required has a star",
        'key = row["secret"]; api_key = os.environ["KEY"]',
    ]
    texts = [*kept, "the secret: xyzzy, and xyzzy again", "password: the", "pwd=s3same the s3same"]
    usual = ["this is required of the reader, who has the next page in the book"] * 50
    docs = spark.createDataFrame(list(enumerate(texts + usual)), "doc_id long, text string")
    masked = {r.doc_id: r.text for r in mask_personal_data(docs, fit(docs)).collect()}
    assert [masked[i] for i in range(len(kept))] == kept
    assert [masked[i] for i in range(4, 7)] == ["the secret: <SECRET>, and <SECRET> again", "password: the", "pwd=<SECRET> the <SECRET>"]


def test_many_named_values_of_one_beginning_take_no_longer_each():
    def seconds(n: int) -> float:
        text = " ".join(f"token=key-{i:06} key-{i:06}" for i in range(n))
        start = time.process_time()
        assert len(nodes_of(text, [])[0]) == 2 * n
        return time.process_time() - start

    seconds(1000)
    assert seconds(16_000) < 40 * max(seconds(1000), 0.01)


def noisy_documents(spark):
    """Invented texts, a third of them full of symbols, with labels."""
    rng = random.Random(2)
    rows = []
    for i in range(900):
        words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(80)]
        rows.append((i, " ".join(w + ("###" if i % 3 == 0 else "") for w in words), 0 if i % 3 == 0 else 1))
    rows += [(1000 + i, text, None) for i, text in enumerate(ODD)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    return table.select("doc_id", "text"), table.select("doc_id", "quality")


def test_both_quality_models_learn_held_out_labels(spark):
    docs, labels = noisy_documents(spark)
    scored = score_quality(docs, labels).join(labels, "doc_id").where("held_out and quality is not null").collect()
    assert len(scored) > 200 and np.mean([r.predicted == r.quality for r in scored]) > 0.97
    judged = {r.doc_id: r for r in judge_quality(docs, labels).collect()}
    assert all(judged[i].kept == (i % 3 != 0) for i in range(900))
    assert judged[1000].n_words == 0 and judged[1000].base_failed and judged[1006].n_repeat_words == 4000
    for none in (labels.limit(0), labels.selectExpr("doc_id + 5000 as doc_id", "quality")):
        assert score_quality(docs, none).where("score <> 0.5").isEmpty()


def test_text_statistics_count_repeats(spark):
    row = text_statistics(spark.createDataFrame([(1, "a b c d a b c\nx\nx\n \n|$")], "doc_id long, text string")).first()
    assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (10, 11, 2, 1, 6)


def test_sequences_hold_everything_once_without_conflicts(spark):
    rng = random.Random(3)
    texts = [*ODD, *("w" * rng.randint(1, 300) for _ in range(300)), *["same text"] * 20]
    rows = [(i, t, "hot" if i % 3 else str(i % 7)) for i, t in enumerate(texts)]
    sequences = pack(spark.createDataFrame(rows, "doc_id long, text string, source string"), 500, 2, with_text=True).collect()
    pieces = {}
    for s in sequences:
        assert len(s.text) == s.used <= 500
        at = 0
        for p in s.pieces:
            pieces[(p.doc_id, p.start)] = s.text[at : at + p.length]
            at += p.length + 1
        sources = [rows[p.doc_id][2] for p in s.pieces]
        assert max(map(sources.count, sources)) <= 2
        assert sum(rows[p.doc_id][1] == "same text" for p in s.pieces) <= 1
    for i, text in enumerate(texts):
        assert "".join(part for (d, _), part in sorted(pieces.items()) if d == i) == (text or "")


@pytest.mark.parametrize("seed", range(20))
def test_best_fit_equals_a_search_through_all_bins(seed):
    rng = np.random.default_rng(seed)
    n, capacity = 300, 60
    lengths, sources, clusters = rng.integers(1, 40, n), rng.integers(-1, 4, n), rng.integers(-1, 30, n)
    lengths = np.where(clusters >= 15, clusters - 10, lengths)  # Half of the clusters have one length, as equal texts do.
    limits = np.array([1, 2, 3, 9])
    found = best_fit(lengths, sources, clusters, capacity, limits)
    bins: list[list[int]] = []
    for i in np.lexsort((sources, clusters, -lengths)):
        fits = [
            (capacity - lengths[held].sum(), b)
            for b, held in enumerate(bins)
            if lengths[held].sum() + lengths[i] <= capacity
            and (clusters[i] < 0 or clusters[i] not in clusters[held])
            and (sources[i] < 0 or (sources[held] == sources[i]).sum() < limits[sources[i]])
        ]
        if not fits:
            bins.append([])
        bins[min(fits)[1] if fits else -1].append(i)
    assert [sorted(np.flatnonzero(found == b)) for b in range(len(bins))] == [sorted(held) for held in bins]


def test_copies_blank_texts_and_single_sources_pack_well(spark):
    # Invented texts: very many copies of a short one, empty ones, and long ones of one source.
    copies = spark.range(20_000).selectExpr("cast(null as long) as doc_id", "'same' as text", "'a' as source")
    assert pack(copies).count() == 20_000
    blank = spark.range(500).selectExpr("id as doc_id", "if(id % 2 = 0, '', null) as text", "cast(null as string) as source")
    assert [r.used for r in pack(blank).collect()] == [500]
    rows = spark.range(2000).selectExpr("id as doc_id", "concat(id, repeat('x', int(200 + id * 7919 % 2800))) as text", "'a' as source")
    used = [r.used for r in pack(rows).collect()]
    assert sum(used) > 0.9 * 32_768 * len(used)


def test_address_rules_and_list(spark):
    urls = ["http://A.example.net/en/1?x", "https://b.org/fr/2", "http://www.bad.com/x.html#a", "http://bad.com/x/", "no address", None, "http://net"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("allow", "org", "/fr/")]
    out = {r.page_id: r for r in filter_urls(pages, pages.where("page_id = 3"), rules).collect()}
    assert (out[0].host, out[0].path, out[0].rule, out[0].verdict) == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert [out[i].verdict for i in range(1, 7)] == ["allow", "block", "block", "allow", "allow", "allow"]
    assert (out[5].host, out[5].path, out[6].rule) == ("", "", None)


def test_language_uses_letters_and_surroundings(spark):
    english, german = "the house and the garden with that thing ", "der garten und das haus mit dem ding ist "
    labelled = spark.createDataFrame([(english * 3, "en"), (german * 3, "de")], "text string, lang string")
    languages, letters = learn_letters(labelled)
    html = lambda lang, text: f'<html lang="{lang}"><script>var x</script><p>{text}</p></html>'
    rows = [(i, f"http://h{i % 2}.com/{x}/1", html(x, t)) for i in range(20) for x, t in [("en", english) if i % 2 else ("de", german)]]
    rows += [(100, "http://h0.com/de/5", html("de", "")), (101, None, None)]
    pages = page_records(spark.createDataFrame(rows, "page_id long, url string, html string"))
    found = {r.page_id: r.lang for r in identify_language(pages, ["page_id"], languages, letters).collect()}
    assert all(found[i] == ("en" if i % 2 else "de") for i in range(20)) and found[100] == "de" and found[101] in languages


def test_language_without_examples_is_unknown(spark):
    records = page_records(spark.createDataFrame([(1, "http://a.com/en/", "<html lang=en>the text")], "page_id long, url string, html string"))
    for labelled in ([], [(None, "en"), ("", "en"), ("text", None)]):
        known = learn_letters(spark.createDataFrame(labelled, "text string, lang string"))
        assert [tuple(r) for r in identify_language(records, ["page_id"], *known).collect()] == [(1, None, None)]


def test_broken_markup_is_read_in_one_pass(spark):
    n = 400_000
    broken = ["<" * n, "<script>" * n, "<html " * n, "<style " * n, "a <b>bold</b><script>x = '<p>'"]
    start = time.monotonic()
    texts = [r.text for r in page_records(spark.createDataFrame([(i, None, x) for i, x in enumerate(broken)], "page_id long, url string, html string")).collect()]
    assert time.monotonic() - start < 30
    assert texts[4].split() == ["a", "bold"] and texts[1].strip() == ""


@pytest.mark.parametrize("from_files", [True, False])
def test_rare_languages_are_learnt_and_copies_count_as_rows(spark, scratch_dir, from_files):
    # Invented texts: half of the frequent language's rows are copies of one.
    rows = [(f"word {i:05}" if i % 2 else "qqqqqqqqqq", "en") for i in range(6000)] + [(f"sana {i}", "fi") for i in range(3)]
    labelled = spark.createDataFrame(rows, "text string, lang string")
    if from_files:
        labelled.write.parquet(f"{scratch_dir}/labelled.parquet")
        labelled = spark.read.parquet(f"{scratch_dir}/labelled.parquet")
    languages, letters = learn_letters(labelled, max_rows=600)
    assert languages == ["en", "fi"]
    copied = np.exp(letters[0, _trigrams(["qqqqqqqqqq"])[0][-1]])
    # About 300 of 600 rows with 8 such runs among 10; 0.5 is added to each cell.
    assert copied == pytest.approx(300 * 8 / (600 * 10 + 0.5 * CELLS), rel=0.25)


def test_sampled_pieces_round_trip_and_repeat(spark):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    from lastmile.llm.sampled_pieces import join_pieces, read_vocabulary, sample_pieces

    vocabulary = read_vocabulary(os.path.join(folder, "piece_bpe_32k.model"))
    texts = [*ODD, "▁ a  b\n\n c ", "the same words " * 50, "the same words " * 50]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    encoded = sample_pieces(docs, vocabulary)
    assert {r.doc_id: r.text for r in join_pieces(encoded, vocabulary).collect()} == dict(enumerate(texts))
    first = {r.doc_id: r.pieces for r in encoded.collect()}
    again = {r.doc_id: r.pieces for r in sample_pieces(docs.repartition(5), vocabulary).collect()}
    assert first == again and first[8] != first[9]
