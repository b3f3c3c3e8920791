"""Similarity join of documents on word n-grams by a blocked sparse product of their incidence matrix."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastmile.llm.hashing import MinHasher, digests, distinct, slices, word_shingles
from lastmile.llm.set_links import similar_groups
from lastmile.llm.stored import stored
from lastmile.llm.texts import map_texts, text_key

BANDS, ROWS = 32, 6


def _sketch(words: int, hasher: MinHasher):
    def compute(texts: list[str | None]) -> tuple[list, list, list]:
        texts = [t or "" for t in texts]
        sizes, nodes, bands = [], [], []
        for start, end in slices(texts):
            hashes, counts = distinct(*word_shingles(texts[start:end], words))
            keys = iter(hasher.keys(hashes, counts))
            sizes += counts.tolist()
            nodes += [int(d) if c else None for d, c in zip(digests(hashes, counts), counts, strict=True)]
            bands += [next(keys).tobytes() if c else None for c in counts]
        return sizes, nodes, bands

    return compute


def _members(words: int):
    def compute(texts: list[str | None]) -> tuple[list]:
        return ([np.unique(word_shingles([t or ""], words)[0]).tobytes() for t in texts],)

    return compute


def ngram_join(documents: DataFrame, words: int = 4, percent: int = 85, row_key: str | None = None) -> DataFrame:
    """Groups of documents that links of high n-gram overlap connect.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored.  A
    document's set holds its distinct shingles of ``words`` lower-cased (A-Z)
    words, or its whole word sequence if that is shorter.  Two documents link
    when 100 x shared shingles >= ``percent`` x shingles of either one.  The
    blocks that are multiplied gather all documents that share one of 32 keys
    of 6 minimum hashes; a pair at 85 % similarity is missed with a probability
    below one in a million.  Overlaps within a block are counted exactly.

    Returns (doc_id, n_shingles, component_id), one row per input row, with the
    smallest doc_id that links reach.  A null or blank text has an empty set
    and no link.  Rows with equal sets are always linked, whatever their ids; a
    null doc_id is never the smallest unless its group has no other.

    With ``row_key``, a column that no two rows share, the result has it too,
    and ``kept``: true for exactly one row of each group, one with the smallest
    doc_id.
    """
    key = [row_key] if row_key else []
    hasher = MinHasher(BANDS, ROWS)
    text = F.col("text")
    sketches = stored(
        map_texts(
            documents,
            text,
            ["doc_id", text_key(text).alias("text_key"), *key],
            "n_shingles long, node long, bands binary",
            _sketch(words, hasher),
        )
    )
    filled = sketches.where(F.col("node").isNotNull()).withColumnRenamed("n_shingles", "size")

    def fetch(wanted: DataFrame) -> DataFrame:
        """One document's shingles for every wanted node."""
        one = filled.groupBy("node").agg(F.min(F.struct("text_key", "doc_id")).alias("at"))
        places = wanted.join(one, "node").select(*wanted.columns, "at.text_key", F.col("at.doc_id").alias("at_id"))
        texts = documents.select(text, text_key(text).alias("found_key"), F.col("doc_id").alias("found_id"))
        here = (F.col("text_key") == F.col("found_key")) & F.col("at_id").eqNullSafe(F.col("found_id"))
        found = texts.join(places.hint("shuffle_hash"), here)
        return map_texts(found, F.col("text"), wanted.columns, "members binary", _members(words))

    groups = similar_groups(filled, BANDS, percent, fetch)
    first = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", *key)
    nodes = filled.groupBy("node").agg(F.min(first).alias("least")).join(groups, "node", "left")
    nodes = nodes.withColumn("component", F.coalesce("component", "node"))
    least = nodes.groupBy("component").agg(F.min("least").alias("first"))
    named = nodes.join(least, "component").select("node", "first")
    kept = [F.coalesce(F.col(row_key) == F.col(f"first.{row_key}"), F.lit(True)).alias("kept")] if row_key else []
    return sketches.join(named, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("first.doc_id", "doc_id").alias("component_id"), *key, *kept
    )
