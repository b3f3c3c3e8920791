"""Tell the language of texts from their letters and from what surrounds them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastmile.llm.columns import LOWER, UPPER
from lastmile.llm.hashing import slices
from lastmile.llm.row_keys import with_row_key
from lastmile.llm.stored import stored
from lastmile.llm.texts import map_texts
from lastmile.llm.url_filter import host_of, path_of

CELLS = 1 << 14


def _trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The cells of all runs of three letters or other characters, and their number in each text."""
    codes = np.frombuffer("".join(f"  {t.lower()}" for t in texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    lengths = np.fromiter((len(t.lower()) for t in texts), np.int64, len(texts))
    cells = (codes[2:] * np.uint32(0x9E3779B1) ^ codes[1:-1] * np.uint32(0x85EBCA77) ^ codes[:-2] * np.uint32(0xC2B2AE3D)) * np.uint32(0x27D4EB2F)
    begins = np.cumsum(lengths + 2) - lengths - 2
    at = np.repeat(begins - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
    return (cells[at] >> np.uint32(18)).astype(np.int64), lengths


def learn_letters(labelled: DataFrame, max_rows: int = 20_000) -> tuple[list[str], np.ndarray]:
    """All languages of the rows (text, lang), and the log likelihood of each trigram cell in them.

    A language with more than ``max_rows`` rows is learnt from about that many at most,
    picked row by row, so copies of one text count as often as they occur.
    """
    rows = labelled.select("text", "lang").where("text <> '' and lang is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    large = [F.lit(x) for lang, n in sizes.items() if n > max_rows for x in (lang, -(-n // max_rows))]
    if large:
        share = F.coalesce(F.create_map(*large)[F.col("lang")], F.lit(1))
        rows = with_row_key(rows, "_row").where(F.pmod(F.xxhash64("_row"), share) == 0).select("text", "lang")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                for start, end in slices(texts := texts.tolist()):
                    sums[lang] = sums.get(lang, 0) + np.bincount(_trigrams(texts[start:end])[0], minlength=CELLS)
        for lang, cells in sums.items():
            used = np.flatnonzero(cells)
            yield pd.DataFrame({"lang": lang, "cell": used, "n": cells[used]})

    table = rows.mapInPandas(count, "lang string, cell int, n long").groupBy("lang", "cell").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(table["lang"].unique())
    if not languages:
        return [], np.zeros((0, CELLS), np.float32)
    counts = np.full((len(languages), CELLS), 0.5)
    counts[[languages.index(x) for x in table["lang"]], table["cell"]] += table["n"]
    return languages, np.log(counts / counts.sum(1, keepdims=True)).astype(np.float32)


def page_records(pages: DataFrame) -> DataFrame:
    """(page_id, text, host, suffix, section, declared) of web pages (page_id, url, html).

    ``suffix`` is the last label of the host, ``section`` a path that begins
    with two letters alone, ``declared`` the language that the markup names.
    As in browsers, a script that nothing ends takes the rest of the page.
    """
    html, url = F.coalesce("html", F.lit("")), F.col("url")
    text = F.regexp_replace(F.regexp_replace(html, r"(?is)<(script|style)\b[^<>]*+>.*?(?:</\1>|\z)", " "), r"<[^<>]*+>|&[a-zA-Z#0-9]+;", " ")
    found = lambda column: F.nullif(F.translate(column, UPPER, LOWER), F.lit(""))
    return pages.select(
        "page_id",
        text.alias("text"),
        F.nullif(host_of(url), F.lit("")).alias("host"),
        found(F.regexp_extract(host_of(url), r"\.([^.:]+)(?::[0-9]*)?$", 1)).alias("suffix"),
        found(F.regexp_extract(path_of(url), r"^/([A-Za-z]{2})(?:/|$)", 1)).alias("section"),
        found(F.regexp_extract(html, r"(?i)<html\b[^<>]*?\blang=[\"']?([a-z]{2,3})", 1)).alias("declared"),
    )


def identify_language(records: DataFrame, keys: list[str], languages: list[str], letters: np.ndarray, strength: float = 5.0) -> DataFrame:
    """The likeliest language of every record, from all its evidence.

    ``records`` has the columns ``keys``, text, host, suffix, section and
    declared; any may be null.  Letters give a likelihood; as neighbouring
    trigrams depend on each other, its weight grows with the square root of the
    length.  Grouped sums of the texts' own probabilities then tell how often
    each language goes with a host, suffix, section or declared language.  A
    host's prior leans on that of its suffix, and that one on the whole table,
    with the weight of ``strength`` records; a record never counts for itself.

    Returns ``keys``, ``lang`` and ``probability``, one row per input row.  With
    no evidence at all the table's most frequent language is returned.  Both are
    null if no language is known.
    """
    n = len(languages)
    if not n:
        return records.select(*keys, F.lit(None).cast("string").alias("lang"), F.lit(None).cast("double").alias("probability"))

    def compute(texts: list[str | None]) -> list[list[np.ndarray]]:
        texts = [t or "" for t in texts]
        out = []
        for start, end in slices(texts):
            cells, lengths = _trigrams(texts[start:end])
            sums = np.zeros((end - start, n))
            filled = lengths > 0
            if filled.any():
                begins = (np.cumsum(lengths) - lengths)[filled]
                sums[filled] = np.add.reduceat(letters[:, cells], begins, axis=1, dtype=np.float64).T / np.sqrt(lengths[filled])[:, None]
            chances = np.exp(sums - sums.max(1, keepdims=True))
            out += list(chances / chances.sum(1, keepdims=True))
        return [out]

    fields = ["host", "suffix", "section", "declared"]
    scored = stored(map_texts(records, F.col("text"), [*keys, *fields], "letters array<double>", compute))
    sums = F.array(*[F.sum(F.get("letters", F.lit(i))) for i in range(n)])
    overall = scored.agg(sums.alias("all")).first()["all"]
    total = sum(x or 0.0 for x in overall) or 1.0
    base = F.array(*[F.lit(((x or 0.0) + 1) / (total + n)) for x in overall])
    joined = scored
    for field in fields:
        joined = joined.join(scored.where(F.col(field).isNotNull()).groupBy(field).agg(sums.alias(f"{field}_sums")), field, "left")

    def others(field: str, i: int) -> Column:
        return F.greatest(F.lit(0.0), F.coalesce(F.get(f"{field}_sums", F.lit(i)) - F.get("letters", F.lit(i)), F.lit(0.0)))

    def share(field: str, i: int, prior: Column) -> Column:
        seen = sum((others(field, j) for j in range(n)), F.lit(0.0))
        return (others(field, i) + strength * prior) / (seen + strength)

    scores = []
    for i in range(n):
        known = F.get(base, F.lit(i))
        prior = share("host", i, share("suffix", i, known))
        hints = F.log(share("section", i, known) / known) + F.log(share("declared", i, known) / known)
        scores.append(F.log(F.greatest(F.get("letters", F.lit(i)), F.lit(1e-12))) + F.log(prior) + hints)
    ranked = joined.select(*keys, F.array(*scores).alias("scores"))
    best = F.array_max("scores")
    lang = F.get(F.array(*map(F.lit, languages)), (F.array_position("scores", best) - 1).cast("int"))
    summed = F.aggregate("scores", F.lit(0.0), lambda acc, s: acc + F.exp(s - F.array_max("scores")))
    return ranked.select(*keys, lang.alias("lang"), (1 / summed).alias("probability"))
