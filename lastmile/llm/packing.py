"""Pack documents into training sequences of equal length without putting relatives side by side."""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastmile.llm.row_keys import with_row_key

PIECES_PER_SHARD = 20_000
CHARS_PER_SHARD = 12_000_000


def source_limits(lengths: np.ndarray, sources: np.ndarray, capacity: int, least: int = 4) -> np.ndarray:
    """How many pieces of each source a bin may hold: ``least``, or twice an even spread over the fewest possible bins."""
    bins = max(1, -(-int(lengths.sum()) // capacity))
    return np.maximum(least, 2 * -(-np.bincount(sources[sources >= 0]) // bins))


def best_fit(lengths: np.ndarray, sources: np.ndarray, clusters: np.ndarray, capacity: int, limits: np.ndarray) -> np.ndarray:
    """The bin of each piece; longest pieces first, each into the fullest bin that has room and no conflict.

    Open bins lie in order of the room left.  Each carries two bitmaps: its
    duplicate clusters, and as many bits for every source as ``limits`` allows
    pieces of it.  The search starts at the first bin with enough room and goes
    on to the next until both bitmaps allow the piece.  A piece like the one
    before it (in length, source and cluster) goes on where that search ended,
    for what was passed over then is still closed to it.  Sources and clusters
    below 0 never conflict.
    """
    bins = np.empty(len(lengths), np.int64)
    shared = np.flatnonzero(np.bincount(clusters[clusters >= 0], minlength=1) > 1)
    bit = {c: 1 << i for i, c in enumerate(shared.tolist())}
    widths = limits.tolist()
    offsets = [0, *np.cumsum(limits).tolist()]
    rooms: list[tuple[int, int]] = []
    held_sources: list[int] = []
    held_clusters: list[int] = []
    before, reached = None, (0, -1)
    for i in np.lexsort((sources, clusters, -lengths)).tolist():
        need, source, cluster = int(lengths[i]), int(sources[i]), bit.get(int(clusters[i]), 0)
        offset, full = (offsets[source], (1 << widths[source]) - 1) if source >= 0 else (0, 0)
        at = bisect_left(rooms, reached if before == (need, source, cluster) else (need, -1))
        while at < len(rooms):
            b = rooms[at][1]
            if not held_clusters[b] & cluster and (source < 0 or held_sources[b] >> offset & full != full):
                break
            at += 1
        if at < len(rooms):
            room, b = rooms.pop(at)
        else:
            room, b = capacity, len(held_sources)
            held_sources.append(0)
            held_clusters.append(0)
        held_clusters[b] |= cluster
        if source >= 0:
            taken = held_sources[b] >> offset & full
            held_sources[b] |= (taken + 1 & ~taken) << offset
        if room > need:
            insort(rooms, (room - need, b))
        # The piece's own bin may still take others like it, unless their cluster forbids it.
        before, reached = ((need, source, cluster), (room, b)) if cluster else (None, reached)
        bins[i] = b
    return bins


def pack(documents: DataFrame, capacity: int = 32_768, per_source: int | None = None, with_text: bool = False) -> DataFrame:
    """Sequences of at most ``capacity`` characters that together hold every document once.

    ``documents`` has doc_id, text and source.  A longer text is cut into pieces
    of full length and a rest; each piece is followed by one line feed.  No
    sequence holds two documents with the same words (equal but for white space
    and case), nor more than ``per_source`` pieces of one source; without that
    number a source may have four, or twice its even share if that is more, so
    that tables of few sources fill their sequences too.  Pieces are dealt at
    random to shards of bounded size, and each shard packs by itself.

    Returns (sequence_id, used, pieces array<doc_id, start, length>) and, if
    asked for, the sequence's ``text``.  Null and empty texts have length 0 and
    still get a place; they repeat no one.  A null source never conflicts.
    """
    step = capacity - 1
    text = F.coalesce("text", F.lit(""))
    same = F.xxhash64(F.lower(F.regexp_replace(text, r"\s+", " ")))
    starts = F.sequence(F.lit(0).cast("long"), F.greatest(F.length(text) - 1, F.lit(0)).cast("long"), F.lit(step).cast("long"))
    numbered = with_row_key(documents.select("doc_id", "source", "text"), "row")
    rows = numbered.select("row.row", "doc_id", "source", same.alias("cluster"), F.length(text).cast("long").alias("whole"), text.alias("text"), F.explode(starts).alias("start"))
    rows = rows.withColumn("length", F.least(F.lit(step), F.col("whole") - F.col("start")))
    size = documents.agg(F.sum(F.ceil((F.length(text) + 1) / step)), F.sum(F.length(text))).first()
    shards = max(1, -(-(size[0] or 0) // PIECES_PER_SHARD), -(-(size[1] or 0) // CHARS_PER_SHARD))
    shard = F.pmod(F.xxhash64("row", "doc_id", "cluster", "start"), F.lit(shards))
    body = F.expr("substring(text, cast(start + 1 as int), cast(length as int))") if with_text else F.lit(None).cast("string")

    def packed(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "start", "cluster"], ascending=[False, True, True, True], ignore_index=True)
        lengths = rows["length"].to_numpy() + 1
        sources, clusters = (pd.factorize(rows[c])[0] for c in ("source", "cluster"))
        limits = source_limits(lengths, sources, capacity) if per_source is None else np.full(sources.max() + 1, per_source)
        bins = best_fit(lengths, sources, np.where(lengths > 1, clusters, -1), capacity, limits)
        held: list[list[int]] = [[] for _ in range(bins.max() + 1)]
        for i, b in enumerate(bins.tolist()):
            held[b].append(i)
        ids = [None if missing else d for d, missing in zip(rows["doc_id"].tolist(), rows["no_id"], strict=True)]
        starts, sizes, texts = (rows[c].tolist() for c in ("start", "length", "text"))
        out = []
        for b, members in enumerate(held):
            pieces = [{"doc_id": ids[i], "start": starts[i], "length": sizes[i]} for i in members]
            joined = "".join(texts[i] + "\n" for i in members) if with_text else None
            out.append((int(key[0]) << 32 | b, sum(sizes[i] + 1 for i in members), pieces, joined))
        return pd.DataFrame(out, columns=["sequence_id", "used", "pieces", "text"])

    dealt = rows.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("doc_id"), F.col("doc_id").isNull().alias("no_id"), "source", "cluster", "start", "length", body.alias("text"), shard.alias("shard")
    )
    schema = "sequence_id long, used long, pieces array<struct<doc_id long, start long, length long>>, text string"
    sequences = dealt.groupBy("shard").applyInPandas(packed, schema)
    return sequences if with_text else sequences.drop("text")
