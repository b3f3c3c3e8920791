"""A manifest that proves for every row of a table that it belongs to the table's single fingerprint.

Rows are hashed and sorted into one tree per group; every eight nodes in a row
make the node above them.  The groups' roots make a tree of their own, whose
root stands for the whole table.  The proof of a row lists its siblings on the
way up, so anyone who knows the root can check the row without the others.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lastmile.llm.stored import stored

FAN = 8
_SEGMENT = "array<struct<left: string, right: string, over_groups: boolean>>"


def row_digest(*values: Column) -> Column:
    """SHA-256 of some values of a row, each told apart from its neighbours by its length, and null from empty text."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that follows from a row's digest and the siblings in its proof."""
    return F.aggregate(proof, leaf, lambda below, s: F.sha2(F.concat(s["left"], below, s["right"]), 256))


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with their place ``at`` in their ``tree`` and its ``size``; no tree is ever gathered in one task."""
    dealt = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    dealt = stored(dealt.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row")))
    parts = dealt.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = parts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    return dealt.join(starts, ["tree", "part"]).withColumn("at", F.col("row") + F.col("shift")).drop("part", "row", "shift")


def _runs(nodes: DataFrame, *fields: str) -> DataFrame:
    """Every eight nodes in a row as ``members``, in order, under the ``at`` and ``size`` of the level above."""
    above = [F.floor((F.col(c) + extra) / FAN).cast("long").alias(c) for c, extra in (("at", 0), ("size", FAN - 1))]
    members = F.sort_array(F.collect_list(F.struct(F.col("at").alias("place"), "digest", *fields))).alias("members")
    return nodes.groupBy("tree", *above).agg(members)


def _siblings(digests: Column, place: Column, over_groups: bool) -> Column:
    """The segment of a run's member: what stands before and after it."""
    after = F.slice(digests, place + 2, F.greatest(F.size(digests) - place - 1, F.lit(0)))
    parts = F.concat_ws("", F.slice(digests, 1, place)), F.concat_ws("", after)
    return F.struct(parts[0].alias("left"), parts[1].alias("right"), F.lit(over_groups).alias("over_groups"))


def _grown(nodes: DataFrame, levels: int, level: int, over_groups: bool) -> tuple[list[DataFrame], DataFrame]:
    """Links of nodes (tree, at, size, digest, id, height) to the nodes above them, and the root of each tree."""
    links, roots = [], [nodes.where("size = 1")]
    for height in range(level + 1, level + levels + 1):
        runs = _runs(nodes.where("size > 1"), "id", "height")
        name = F.concat_ws(":", F.lit(height), "at", "tree")
        joined = F.sha2(F.concat_ws("", "members.digest"), 256)
        runs = stored(runs.select("*", name.alias("id"), joined.alias("digest"), F.lit(height).alias("height")))
        each = runs.select(F.col("id").alias("up"), F.col("members.digest").alias("digests"), F.posexplode("members").alias("place", "m"))
        links.append(each.select("m.id", "m.height", "up", F.array(_siblings(F.col("digests"), F.col("place"), over_groups)).alias("path")))
        nodes = runs.drop("members")
        roots.append(nodes.where("size = 1"))
    return links, reduce(DataFrame.unionByName, [r.select("tree", "digest", "id", "height") for r in roots])


def _levels(size: int | None) -> int:
    """How many levels of runs lead from so many nodes to one."""
    levels, size = 0, size or 0
    while size > 1:
        levels, size = levels + 1, -(-size // FAN)
    return levels


def _to_root(links: DataFrame, root: str | None, height: int) -> DataFrame:
    """(id, path) with each node's segments up to the root.

    Every node points to an ancestor and holds the siblings on the way there.  A
    self-join appends what that ancestor holds, which doubles the distance.
    """
    up = F.when(F.col("up") != F.lit(root), F.col("up"))
    paths, distance = stored(links.withColumn("up", up)), 1
    while distance < height:
        # An ancestor so far up is at least as high; few are left once many nodes share one.
        further = paths.where(F.col("height") > distance).select(F.col("id").alias("up"), F.col("up").alias("next"), F.col("path").alias("rest"))
        joined = paths.where("up is not null").join(further, "up")
        moved = joined.select("id", "height", F.col("next").alias("up"), F.concat("path", "rest").alias("path"))
        paths, distance = stored(paths.where("up is null").unionByName(moved)), 2 * distance
    return paths.select("id", "path")


def merkle_proofs(rows: DataFrame, leaf: Column, group: str = "lang", order: str = "doc_id", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of every row, with its ``leaf`` digest, ``subroot``, ``root`` and ``proof``.

    Each value of ``group`` has a tree of its own over its rows by ``order``,
    null first; rows that agree there follow by digest, so the order in which a
    table is read plays no part.  A group's only row is its own subroot, and an
    only subroot is the root.  Of ``proof``, the segments with ``over_groups``
    lead from the subroot to the root.  An empty table has no proofs.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(tree.alias("tree"), F.col(order).alias("key"), leaf.alias("digest"), F.struct(*keep).alias("kept"))
    leaves = _numbered(leaves, "key", "digest")
    # A tree's only leaf passes through its run unchanged.
    digest = F.when(F.col("alone"), F.element_at("members.digest", 1)).otherwise(F.sha2(F.concat_ws("", "members.digest"), 256))
    runs = _runs(leaves.withColumn("alone", F.col("size") == 1), "kept", "alone").withColumn("alone", F.element_at("members.alone", 1))
    name = F.concat_ws(":", F.lit(1), "at", "tree")
    runs = stored(runs.select("*", digest.alias("digest"), name.alias("id"), F.lit(1).alias("height")))
    nodes = runs.select("tree", "at", "size", "digest", "id", "height")
    levels = _levels(nodes.agg(F.max("size")).first()[0])
    links, subroots = _grown(nodes, levels, 1, False)
    groups = _numbered(subroots.select(F.lit("/").alias("tree"), F.col("tree").alias("key"), "digest", "id", "height"), "key")
    more = _levels(groups.agg(F.max("size")).first()[0])
    above, roots = _grown(groups.drop("key"), more, 1 + levels, True)
    root = roots.first()
    none = nodes.select("id", "height", F.lit(None).cast("string").alias("up"), F.array().cast(_SEGMENT).alias("path")).where(F.lit(False))
    paths = _to_root(reduce(DataFrame.unionByName, [*links, *above], none), root and root["id"], levels + more)

    path = F.coalesce("path", F.array().cast(_SEGMENT))
    placed = runs.join(paths, "id", "left").withColumn("path", path)
    subroot = fold_proof(F.col("digest"), F.filter("path", lambda s: ~s["over_groups"]))
    each = placed.select("alone", "path", subroot.alias("subroot"), F.col("members.digest").alias("digests"), F.posexplode("members").alias("place", "m"))
    own = F.when(F.col("alone"), F.array().cast(_SEGMENT)).otherwise(F.array(_siblings(F.col("digests"), F.col("place"), False)))
    return each.select("m.kept.*", F.col("m.digest").alias("leaf"), "subroot", F.lit(root and root["digest"]).alias("root"), F.concat(own, "path").alias("proof"))
