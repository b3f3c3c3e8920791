"""Keep one of each group of nearly equal lines across all documents."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lastmile.llm.hashing import MinHasher, char_shingles, digests, distinct, slices
from lastmile.llm.set_links import similar_groups
from lastmile.llm.stored import stored
from lastmile.llm.texts import map_texts, text_key

BANDS, ROWS = 14, 5
_SPACE = " \t\n\x0b\x0c\r"


def _sketch(chars: int, hasher: MinHasher):
    def compute(texts: list[str | None]) -> tuple[pa.Array]:
        counts, parts = [], []
        for start, end in slices([t or "" for t in texts]):
            split = [[(i, x) for i, line in enumerate((t or "").split("\n")) if (x := line.strip(_SPACE))] for t in texts[start:end]]
            counts += map(len, split)
            numbered = [place for lines in split for place in lines]
            hashes, sizes = char_shingles([line for _, line in numbered], chars)
            parts.append((np.array([i for i, _ in numbered], np.int32), digests(hashes, sizes), sizes.astype(np.int32), hasher.keys(hashes, sizes)))
        lines, nodes, sizes, keys = (np.concatenate(x) for x in zip(*parts, strict=True))
        width = keys.shape[1] * keys.itemsize
        offsets = pa.py_buffer(np.arange(len(keys) + 1, dtype=np.int32) * np.int32(width))
        bands = pa.Array.from_buffers(pa.binary(), len(keys), [None, offsets, pa.py_buffer(np.ascontiguousarray(keys))])
        found = pa.StructArray.from_arrays([pa.array(lines), pa.array(nodes), pa.array(sizes), bands], names=["line", "node", "size", "bands"])
        return (pa.ListArray.from_arrays(pa.array(np.cumsum([0, *counts]), pa.int32()), found),)

    return compute


def _chosen_lines(texts: list[str], wanted: list[list[int]]) -> tuple[list[list[str]]]:
    """The lines of given numbers, for each text."""
    split = (t.split("\n") for t in texts)
    return ([[lines[i].strip(_SPACE) for i in numbers] for lines, numbers in zip(split, wanted, strict=True)],)


@F.pandas_udf(StringType())
def _without_lines(texts: pd.Series, dropped: pd.Series) -> pd.Series:
    """The texts without the lines of the given numbers."""

    def rest(text: str | None, numbers: np.ndarray | None) -> str | None:
        if numbers is None or text is None:
            return text
        gone = set(numbers.tolist())
        return "\n".join(x for i, x in enumerate(text.split("\n")) if i not in gone)

    return pd.Series([rest(t, n) for t, n in zip(texts, dropped, strict=True)], dtype=object)


def dedup_lines(documents: DataFrame, chars: int = 8, percent: int = 80) -> DataFrame:
    """``documents`` without lines that (nearly) repeat a line found elsewhere or earlier.

    Lines are compared by the Jaccard similarity of their runs of ``chars``
    characters, white space at the ends left out.  Minimum hashes in 14 bands
    of 5 find candidates (a pair at 80 % is missed with a probability of 0.4 %,
    one at 90 % below one in 100,000), exact similarity confirms them, and of
    the lines that links connect the one with the smallest (doc_id, line
    number) stays.  Lines without visible characters are no one's repeat and
    stay.

    Returns all columns with ``text`` shortened, and ``n_lines`` (lines with
    visible characters) and ``n_dropped``.  A document that only repeats others
    keeps its row with no visible text.  Null texts stay null.  Rows that agree
    in doc_id and text count as one document, so both keep or lose a line; a
    null doc_id ranks last.
    """
    text, last = F.col("text"), F.lit(2**63 - 1)
    lines = map_texts(
        documents,
        text,
        [F.coalesce(F.col("doc_id").cast("long"), last).alias("doc"), text_key(text).alias("text_key")],
        "lines array<struct<line int, node long, size int, bands binary>>",
        _sketch(chars, MinHasher(BANDS, ROWS)),
    )
    lines = stored(lines.select("doc", "text_key", F.inline("lines")))

    def fetch(wanted: DataFrame) -> DataFrame:
        """The line itself for every wanted node: a line is far shorter than its shingles, which the tiles make of it."""
        one = lines.groupBy("node").agg(F.min(F.struct("text_key", "doc", "line")).alias("at"))
        line = F.struct(*wanted.columns, F.col("at.line").alias("line"))
        places = wanted.join(one, "node").groupBy("at.text_key", "at.doc").agg(F.collect_list(line).alias("wanted"))
        texts = documents.select(text, text_key(text).alias("found_key"), F.coalesce(F.col("doc_id").cast("long"), last).alias("found"))
        found = texts.join(places.hint("shuffle_hash"), (F.col("text_key") == F.col("found_key")) & (F.col("doc") == F.col("found")))
        made = map_texts(found, text, ["wanted"], "members array<string>", _chosen_lines, [F.col("wanted.line")])
        return made.select(F.inline(F.arrays_zip("wanted", "members"))).select(*[f"wanted.{c}" for c in wanted.columns], "members")

    groups = similar_groups(lines, BANDS, percent, fetch, lambda members: distinct(*char_shingles(members.tolist(), chars)))
    first = F.min(F.struct("doc", "text_key", "line"))
    nodes = lines.groupBy("node").agg(first.alias("first")).join(groups, "node", "left")
    nodes = nodes.withColumn("component", F.coalesce("component", "node"))
    kept = nodes.groupBy("component").agg(F.min("first").alias("kept"))
    keepers = nodes.join(kept, "component").select("node", "kept")
    stays = F.struct("doc", "text_key", "line") == F.col("kept")
    dropped = (
        lines.join(keepers, "node")
        .groupBy("doc", "text_key")
        .agg(F.count_distinct("line").cast("int").alias("n_lines"), F.collect_set(F.when(~stays, F.col("line"))).alias("gone"))
    )
    return _apply(documents, dropped, last)


def _apply(documents: DataFrame, decisions: DataFrame, last: Column) -> DataFrame:
    """Take the decided lines out of the documents, whose own columns stay in place."""
    row = F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("_row")
    keyed = documents.select(row).withColumns({"_doc": F.coalesce(F.col("_row.doc_id").cast("long"), last), "_key": text_key(F.col("_row.text"))})
    decided = decisions.select(
        F.col("doc").alias("_doc"), F.col("text_key").alias("_key"), "n_lines", F.when(F.size("gone") > 0, F.col("gone")).alias("gone")
    )
    joined = keyed.join(decided, ["_doc", "_key"], "left")
    whole = F.col("_row.text")
    shortened = joined.withColumn("_text", F.when(F.col("gone").isNull(), whole).otherwise(_without_lines(F.when(F.col("gone").isNotNull(), whole), "gone")))
    own = [(F.col("_text") if c == "text" else F.col(f"_row.`{c}`")).alias(c) for c in documents.columns]
    return shortened.select(
        *own,
        F.coalesce("n_lines", F.lit(0)).alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).alias("n_dropped"),
    )
