"""Find the documents that best match given texts by their words, exactly.

Documents are sparse vectors: for every term that a query may ask for, the
weight that it has in the document.  A score is an inner product, so a ball of
documents around a centroid cannot hold a better one than the centroid's own
score plus the radius times the query's length.  Every task builds ball trees
over its documents and visits the balls of highest bound first, until none can
beat the best documents found so far.  Bounds are rounded up, and leaves are
scored in integers, so nothing is lost to rounding.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lastmile.llm.stored import stored
from lastmile.llm.texts import map_texts

LEAF_ROWS = 256
TREE_TERMS = 2_000_000
#: Queries with about so many characters are searched for together; each such block reads the documents once.
BLOCK_CHARS = 250_000
_NO_ID = np.iinfo(np.int64).max
#: ASCII characters other than letters and digits end a term; all other characters belong to one.
_ENDS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in order, with A-Z as a-z."""
    return (text or "").encode("utf-8", "surrogatepass").lower().translate(_ENDS).split()


def _runs(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of several runs, one run after another."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


@dataclass
class Vectors:
    """Sparse rows: ``counts[i]`` entries for row i, which lie one after another in ``terms`` and ``weights``."""

    counts: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def take(self, rows: np.ndarray) -> Vectors:
        at = _runs((np.cumsum(self.counts) - self.counts)[rows], self.counts[rows])
        return Vectors(self.counts[rows], self.terms[at], self.weights[at])

    def dot(self, dense: np.ndarray) -> np.ndarray:
        """The inner product of every row with a dense vector, in floating point."""
        sums = np.concatenate([[0.0], np.cumsum(self.weights * dense[self.terms])])
        ends = np.cumsum(self.counts)
        return sums[ends] - sums[ends - self.counts]


class BallTree:
    """Halves of halves of some rows, each with its centroid and radius."""

    def __init__(self, vectors: Vectors, ids: np.ndarray, n_terms: int):
        self.centroids: list[np.ndarray] = []
        self.radii: list[float] = []
        self.children: dict[int, tuple[int, int]] = {}
        self.leaves: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = {}
        self._add(vectors, ids, n_terms)
        self.table = np.stack(self.centroids)
        self.reach = np.array(self.radii)

    def _add(self, v: Vectors, ids: np.ndarray, n_terms: int) -> int:
        node = len(self.radii)
        centroid = np.bincount(v.terms, v.weights, n_terms) / len(ids)
        owner = np.repeat(np.arange(len(ids)), v.counts)
        # Summing squares of differences, not of lengths, keeps the radius of equal rows near zero.
        inside = centroid[v.terms]
        apart = np.bincount(owner, (v.weights - inside) ** 2 - inside**2, len(ids)) + centroid @ centroid
        self.centroids.append(centroid)
        self.radii.append(math.sqrt(max(0.0, apart.max()) + 1e-9 * (centroid @ centroid)))
        if len(ids) <= LEAF_ROWS:
            order = np.argsort(v.terms, kind="stable")
            self.leaves[node] = (np.searchsorted(v.terms[order], np.arange(n_terms + 1)), owner[order], v.weights[order], ids)
            return node
        # Split across the line from the centroid to the row farthest from it.
        far = v.take(np.array([apart.argmax()]))
        line = np.bincount(far.terms, far.weights, n_terms) - centroid
        halves = np.array_split(np.argsort(v.dot(line), kind="stable"), 2)
        left, right = (self._add(v.take(half), ids[half], n_terms) for half in halves)
        self.children[node] = left, right
        return node

    def search(self, query: np.ndarray, found: Best) -> None:
        """Offer to ``found`` every row that may be among the best for the query's terms."""
        bounds = self.table[:, query].sum(1) + math.sqrt(len(query)) * self.reach
        # Far above the error of the sums, far below any difference that matters.
        bounds = bounds * (1 + 1e-9) + 1
        waiting = [(-bounds[0], 0)]
        while waiting and -waiting[0][0] >= found.least:
            node = heapq.heappop(waiting)[1]
            if node in self.leaves:
                starts, owner, weights, ids = self.leaves[node]
                at = _runs(starts[query], starts[query + 1] - starts[query])
                scores = np.zeros(len(ids), np.int64)
                np.add.at(scores, owner[at], weights[at])
                found.offer(scores, ids)
            else:
                for child in self.children[node]:
                    heapq.heappush(waiting, (-bounds[child], child))


class Best:
    """The ``top`` highest scores above 0 seen so far; of equal ones those with the smallest id."""

    def __init__(self, top: int):
        self.top, self.least = top, 1
        self.scores = self.ids = np.empty(0, np.int64)

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.least
        if good.any():
            scores, ids = np.concatenate([self.scores, scores[good]]), np.concatenate([self.ids, ids[good]])
            order = np.lexsort((ids, -scores))[: self.top]
            self.scores, self.ids = scores[order], ids[order]
            if len(order) == self.top:
                self.least = int(self.scores[-1])


def _best_of(rows: DataFrame, top: int, *groups: str | Column) -> DataFrame:
    order = Window.partitionBy(*groups).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def _search_block(documents: DataFrame, items: Sequence[tuple[int | None, str | None]], top: int) -> DataFrame:
    words = [sorted(set(terms_of(text))) for _, text in items]
    numbers = {term: i for i, term in enumerate(sorted(set().union(*words)))}

    def count(texts: list[str | None]) -> list[pa.Array | list]:
        lengths, held = [], []
        for text in texts:
            terms = terms_of(text)
            lengths.append(len(terms))
            held.append(np.unique([numbers[t] for t in terms if t in numbers], return_counts=True))
        return [lengths, *([x[i].astype(np.int32) for x in held] for i in (0, 1))]

    counted = stored(map_texts(documents, F.col("text"), [F.col("doc_id").cast("long").alias("doc_id")], "n long, terms array<int>, times array<int>", count))
    filled, total = counted.where("n > 0").agg(F.count("*"), F.sum("n")).first()
    holding = {r.term: r["count"] for r in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect()}
    rarity = np.array([math.floor(1000 * math.log((2 * filled + 2) / (2 * holding.get(i, 0) + 1))) for i in range(len(numbers))], np.int64)
    queries = [np.array([numbers[t] for t in terms], np.int64) for terms in words]

    def weighted(n: np.ndarray, counts: np.ndarray, terms: np.ndarray, times: np.ndarray) -> Vectors:
        spread = np.repeat(50 + 50 * n * filled // total, counts)
        return Vectors(counts, terms, rarity[terms] * (1_000_000_000 * times // (1000 * times + 20 * spread)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(top) for _ in queries]
        held: list[tuple[np.ndarray, ...]] = []

        def grow() -> None:
            ids, n, counts, terms, times = map(np.concatenate, zip(*held, strict=True))
            tree = BallTree(weighted(n, counts, terms, times), ids, len(numbers))
            for query, found in zip(queries, best, strict=True):
                tree.search(query, found)

        for batch in batches:
            ids, n, terms, times = batch.columns
            flat = [x.flatten().to_numpy().astype(np.int64) for x in (terms, times)]
            held.append((ids.fill_null(_NO_ID).to_numpy(), n.to_numpy(), terms.value_lengths().to_numpy().astype(np.int64), *flat))
            if sum(len(x[3]) for x in held) >= TREE_TERMS:
                grow()
                held.clear()
        if held:
            grow()
        for i, found in enumerate(best):
            ids = pa.array(found.ids, mask=found.ids == _NO_ID)
            item = pa.array(np.full(len(found.ids), i, np.int32))
            yield pa.RecordBatch.from_arrays([item, ids, pa.array(found.scores)], names=["item", "doc_id", "score"])

    useful = counted.where(F.size("terms") > 0).select("doc_id", "n", "terms", "times")
    found = useful.mapInArrow(search, "item int, doc_id long, score long")
    # Each task offers its best; parts of them are compared first, so that no item's offers meet in one task.
    part = F.pmod(F.xxhash64("doc_id"), F.lit(32))
    ranked = _best_of(_best_of(found, top, "item", part), top, "item")
    names = documents.sparkSession.createDataFrame(pd.DataFrame({"item": range(len(items)), "item_id": pd.array([i for i, _ in items], "Int64")}), "item int, item_id long")
    return ranked.join(F.broadcast(names), "item").select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score")


def search_documents(documents: DataFrame, items: DataFrame, top: int = 50) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` documents with the highest score above 0 for each item.

    ``documents`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``; other columns are ignored.  A score adds up, over the item's
    distinct terms, how rare a term is times how much of the document it makes
    up (Okapi BM25 in integers, with b = 0.5 and k1 = 2).  Equal scores rank by
    ascending doc_id, rows without one last; repeated documents rank one after
    another.  Repeated items are answered once.  A null or empty text has no
    terms and neither finds nor is found.
    """
    asked = items.select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    blocks = max(1, -(-(asked.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS))
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    answers = [_search_block(documents, [tuple(r) for r in asked.where(block == i).collect()], top) for i in range(blocks)]
    return reduce(DataFrame.unionByName, answers)
