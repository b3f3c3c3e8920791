"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastmile.llm.stored import stored

_CONTRACT_AT = 1_000_000


def roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every node of the links a-b with the smallest node that it is connected to (union-find with flat trees)."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    u, v = at[: len(a)], at[len(a) :]
    parent = np.arange(len(nodes))
    while True:
        low, high = np.minimum(parent[u], parent[v]), np.maximum(parent[u], parent[v])
        apart = low != high
        if not apart.any():
            return nodes, nodes[parent]
        np.minimum.at(parent, high[apart], low[apart])
        while (parent != parent[parent]).any():
            parent = parent[parent]


def _contract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replace a partition's links by one link per node, to the smallest node it reaches within the partition."""
    held_a, held_b, held = [], [], 0
    for batch in batches:
        held_a.append(batch["node"].to_numpy())
        held_b.append(batch["parent"].to_numpy())
        held += len(batch)
        if held >= _CONTRACT_AT:
            yield _forest(held_a, held_b)
            held_a, held_b, held = [], [], 0
    if held:
        yield _forest(held_a, held_b)


def _forest(a: list[np.ndarray], b: list[np.ndarray]) -> pd.DataFrame:
    nodes, root = roots(np.concatenate(a), np.concatenate(b))
    child = nodes != root
    return pd.DataFrame({"node": nodes[child], "parent": root[child]})


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (node, parent: long, in any order), without nulls.

    ``component`` is the smallest node of the connected component.  Each
    partition first contracts its own links; rounds of two joins then hang
    every node under its smallest parent, link its other parents to that one,
    and skip to the parent's parent, until nothing changes.  A node with very
    many links is only ever the key of joins, whose large partitions Spark can
    split, never a group in one task.
    """
    edges = stored(links.select("node", "parent").mapInPandas(_contract, "node long, parent long").distinct())
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "parent") % 1_000_003)).first()
        if state == seen:
            break
        seen = state
        least = edges.groupBy("node").agg(F.min("parent").alias("least"))
        hung = edges.join(least, "node")
        moved = hung.select("node", F.col("least").alias("parent")).union(
            hung.where(F.col("parent") != F.col("least")).select(F.col("parent").alias("node"), F.col("least").alias("parent"))
        )
        above = least.select(F.col("node").alias("parent"), F.col("least").alias("above"))
        edges = stored(
            moved.distinct().join(above, "parent", "left").select("node", F.least("parent", F.coalesce("above", "parent")).alias("parent")).distinct()
        )
    tops = edges.select(F.col("parent").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return edges.select("node", F.col("parent").alias("component")).union(tops)
