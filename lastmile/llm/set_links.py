"""Find every pair of similar sets among very many, and the groups that the pairs form.

Sets are named by a 64-bit digest of their members, so equal sets are one
node.  The work goes in three steps:

1. Sets that share a band key (see ``hashing.MinHasher``) go to the same block
   of rows.  Keys travel packed in arrays; each task first links what shares a
   key within its own rows, so a key that very many sets hold passes on one
   entry per task.
2. Within a block, the sparse product of the set-by-member incidence matrix
   with its transpose gives exact overlaps.  Rows of the largest group found so
   far need no product: any link still missing has an end outside it.
3. A block above the size limit is split into tiles.  They share one pivot row,
   and rows outside the largest group then meet every tile.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastmile.llm.components import components, roots
from lastmile.llm.hashing import mix
from lastmile.llm.stored import stored

KEYS_PER_BUCKET = 500_000
MEMBERS_PER_TILE = 2_000_000
Unpack = Callable[[pd.Series], tuple[np.ndarray, np.ndarray]]


def _same_key(keys: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For entries sorted by key and node: one (key, smallest node) per key, and the links of other nodes to it."""
    order = np.lexsort((nodes, keys))
    keys, nodes = keys[order], nodes[order]
    first = np.ones(len(keys), bool)
    first[1:] = keys[1:] != keys[:-1]
    least = nodes[first][np.cumsum(first) - 1]
    other = nodes != least
    return keys[first], nodes[first], nodes[other], least[other]


def _links_by_band(sketches: DataFrame, bands: int) -> DataFrame:
    """Links (node, parent) among sets that share a band key, enough to connect all that do."""
    buckets = max(1, -(-sketches.count() * bands // KEYS_PER_BUCKET))

    def packed(keys: list[np.ndarray], nodes: list[np.ndarray]) -> pd.DataFrame:
        key, node, linked, least = _same_key(np.concatenate(keys), np.concatenate(nodes))
        # A link found here travels as a key of its own that only its two ends hold.
        pairs = roots(linked, least) if len(linked) else (linked, least)
        apart = pairs[0] != pairs[1]
        own = mix(mix(pairs[0][apart].view(np.uint64)) ^ pairs[1][apart].view(np.uint64))
        key = np.concatenate([key, own, own])
        node = np.concatenate([node, pairs[0][apart], pairs[1][apart]])
        # Within a bucket of bounded size, half of a key tells nearly all apart; the exact overlaps settle the rest.
        bucket = (key >> np.uint64(33)) % np.uint64(buckets)
        order = np.argsort(bucket, kind="stable")
        found, starts = np.unique(bucket[order], return_index=True)
        return pd.DataFrame(
            {
                "bucket": found.astype(np.int64),
                "keys": [x.tobytes() for x in np.split(key[order].astype(np.uint32), starts[1:])],
                "nodes": [x.tobytes() for x in np.split(node[order], starts[1:])],
            }
        )

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, nodes, held = [], [], 0
        for batch in batches:
            keys.append(np.frombuffer(b"".join(batch["bands"]), np.uint64))
            nodes.append(np.repeat(batch["node"].to_numpy(np.int64), bands))
            held += len(batch) * bands
            if held >= KEYS_PER_BUCKET:
                yield packed(keys, nodes)
                keys, nodes, held = [], [], 0
        if held:
            yield packed(keys, nodes)

    def link(bucket: pd.DataFrame) -> pd.DataFrame:
        keys = np.frombuffer(b"".join(bucket["keys"]), np.uint32)
        nodes = np.frombuffer(b"".join(bucket["nodes"]), np.int64)
        _, _, node, parent = _same_key(keys, nodes)
        return pd.DataFrame({"node": node, "parent": parent}).drop_duplicates()

    entries = sketches.select("node", "bands").mapInPandas(pack, "bucket long, keys binary, nodes binary")
    return entries.groupBy("bucket").applyInPandas(link, "node long, parent long")


def overlap_groups(sizes: np.ndarray, members: np.ndarray, labels: np.ndarray, percent: int) -> np.ndarray:
    """Groups of the sets that lie one after another in ``members``, as a label for each.

    Sets link when 100 x shared members >= percent x members of either.  Sets
    with equal ``labels`` are linked beforehand.
    """
    labels = np.unique(labels, return_inverse=True)[1]
    rows = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    order = np.argsort(members, kind="stable")
    ranked = members[order]
    first = np.ones(len(ranked), bool)
    first[1:] = ranked[1:] != ranked[:-1]
    starts = np.flatnonzero(first)
    spans = np.diff(np.append(starts, len(ranked)))
    column = np.empty(len(members), np.int32)
    column[order] = np.cumsum(first) - 1
    rows_by_column, ends = rows[order], np.cumsum(sizes)
    open_rows = np.ones(len(sizes), bool)
    while True:
        counts = np.bincount(labels)
        waiting = np.flatnonzero(open_rows & (labels != counts.argmax()))
        if not len(waiting):
            return labels
        row = waiting[0]
        open_rows[row] = False
        columns = column[ends[row] - sizes[row] : ends[row]]
        columns = columns[spans[columns] > 1]
        n = spans[columns]
        if not len(n):
            continue
        at = np.repeat(starts[columns] - np.cumsum(n) + n, n) + np.arange(n.sum())
        shared = np.bincount(rows_by_column[at], minlength=len(sizes))
        linked = np.flatnonzero(100 * shared >= percent * (sizes[row] + sizes - shared))
        joined = np.unique(labels[np.append(linked, row)])
        if len(joined) > 1:
            labels[np.isin(labels, joined)] = joined[0]


def packed_hashes(members: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of sets that travel as binary values, one set after another, and the sets' sizes."""
    return np.frombuffer(b"".join(members), np.uint64), members.str.len().to_numpy() // 8


def _grouped_tile(percent: int, unpack: Unpack) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def group(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.drop_duplicates("node").sort_values(["block", "node"], ignore_index=True)
        nodes, labels = tile["node"].to_numpy(), tile["label"].to_numpy()
        members, sizes = unpack(tile["members"])
        ends = np.cumsum(sizes)
        edges = np.flatnonzero(np.diff(tile["block"].to_numpy())) + 1
        parents = np.empty(len(tile), np.int64)
        for a, b in zip([0, *edges], [*edges, len(tile)], strict=True):
            found = overlap_groups(sizes[a:b], members[ends[a] - sizes[a] : ends[b - 1]], labels[a:b], percent)
            least = np.full(found.max() + 1, np.iinfo(np.int64).max)
            np.minimum.at(least, found, nodes[a:b])
            parents[a:b] = least[found]
        return pd.DataFrame({"node": nodes, "parent": parents})

    return group


def similar_groups(sketches: DataFrame, bands: int, percent: int, fetch: Callable[[DataFrame], DataFrame], unpack: Unpack = packed_hashes) -> DataFrame:
    """(node, component) for every set that links with another one; ``component`` is the group's smallest node.

    ``sketches`` has (node long, size long, bands binary: ``bands`` packed
    64-bit keys), one row or more per set, and can be read again cheaply.
    ``fetch`` takes rows (node, ...) and returns them with ``members`` added, of
    which ``unpack`` makes the sets' 64-bit hashes, distinct within each set.
    """
    blocks = components(_links_by_band(sketches, bands)).withColumnRenamed("component", "block")
    sized = sketches.groupBy("node").agg(F.max("size").alias("size"))
    rows = stored(blocks.join(sized, "node"))
    weights = rows.groupBy("block").agg(F.sum("size").alias("weight"))
    total, largest = weights.agg(F.sum("weight"), F.max("weight")).first()
    if total is None:
        return rows.select("node", F.col("block").alias("component"))
    tiles = -(-total // MEMBERS_PER_TILE) * 2
    schema = "node long, parent long"

    def verified(assigned: DataFrame) -> DataFrame:
        return fetch(assigned).groupBy("tile").applyInPandas(_grouped_tile(percent, unpack), schema)

    small = rows if largest <= MEMBERS_PER_TILE else rows.join(weights.where(F.col("weight") <= MEMBERS_PER_TILE), "block")
    tile = F.pmod(F.xxhash64("block"), F.lit(tiles))
    links = verified(small.select("node", "block", F.col("node").alias("label"), tile.alias("tile")))
    if largest > MEMBERS_PER_TILE:
        links = links.union(_split_blocks(rows, weights.where(F.col("weight") > MEMBERS_PER_TILE), verified))
    linked = stored(links.where(F.col("node") != F.col("parent")))
    tops = linked.select(F.col("parent").alias("node")).distinct().select("node", F.col("node").alias("parent"))
    return linked.union(tops).withColumnRenamed("parent", "component")


def _split_blocks(rows: DataFrame, large: DataFrame, verified: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Groups within blocks that exceed a tile: tiles that share a pivot row first, then the rows still apart."""
    parts = F.ceil(F.col("weight") / MEMBERS_PER_TILE).cast("long")
    own = rows.join(large.select("block", parts.alias("parts")), "block").withColumn(
        "part", F.pmod(F.xxhash64("node"), F.col("parts"))
    )
    everywhere = F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)
    pivoted = own.withColumn("part", F.explode(F.when(F.col("node") == F.col("block"), everywhere).otherwise(F.array("part"))))
    first = verified(
        pivoted.select("node", "block", F.col("node").alias("label"), F.xxhash64("block", "part").alias("tile"))
    )
    label = components(first.where(F.col("node") != F.col("parent"))).withColumnRenamed("component", "label")
    known = stored(own.join(label, "node", "left").withColumn("label", F.coalesce("label", "node")))
    counts = known.groupBy("block", "label").agg(F.count("*").alias("n"), F.sum("size").alias("label_weight"))
    main = counts.groupBy("block").agg(F.max_by("label", F.struct("n", "label")).alias("main"), (F.sum("label_weight") - F.max("label_weight")).alias("rest"))
    split = known.join(main, "block").withColumn("others", F.ceil(F.col("rest") / MEMBERS_PER_TILE).cast("long")).where("others > 0")
    other = F.pmod(F.xxhash64("node", F.lit(1)), F.col("others"))
    columns = split.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("others") - 1)))
    minor = split.where(F.col("label") != F.col("main")).withColumn("other", other).withColumn("part", F.explode(everywhere))
    crossed = columns.select("node", "block", "label", "part", "other").union(minor.select("node", "block", "label", "part", "other"))
    again = verified(crossed.select("node", "block", "label", F.xxhash64("block", "part", "other").alias("tile")))
    links = known.select("node", F.col("label").alias("parent")).union(again).where(F.col("node") != F.col("parent"))
    return components(links).withColumnRenamed("component", "parent")
