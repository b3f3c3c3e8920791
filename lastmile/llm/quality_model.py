"""Score text quality with random Fourier features, ridge regression and isotonic calibration."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastmile.llm.hashing import distinct, slices, word_hashes, word_shingles
from lastmile.llm.stored import stored
from lastmile.llm.texts import map_texts

WAVES = 256
BINS = 400
_CLASSES = [b"#*$%&|<>", bytes(range(65, 91)), b"!?", b"0123456789", b".,;:", b"\n"]
_MEMBER = np.zeros((len(_CLASSES), 256), np.int64)
for _i, _chars in enumerate(_CLASSES):
    _MEMBER[_i, list(_chars)] = 1
N_STATISTICS = len(_CLASSES) + 5


def statistics(texts: list[str | None]) -> np.ndarray:
    """A row of shape statistics for each text; null counts as empty."""
    texts = [t or "" for t in texts]
    out = np.zeros((len(texts), N_STATISTICS))
    for start, end in slices(texts):
        part = texts[start:end]
        data = [np.bincount(np.frombuffer(t.encode("utf-8", "surrogatepass"), np.uint8), minlength=256) for t in part]
        shares = np.array(data) @ _MEMBER.T
        size = np.maximum(1, np.array(data).sum(1))
        words, n_words = word_hashes(part)
        runs, n_runs = word_shingles(part, 3)
        out[start:end, : len(_CLASSES)] = np.sqrt(shares / size[:, None])
        out[start:end, -5] = np.log1p(n_words)
        out[start:end, -4] = np.log1p(size / np.maximum(1, n_words))
        out[start:end, -3] = distinct(words, n_words)[1] / np.maximum(1, n_words)
        out[start:end, -2] = distinct(runs, n_runs)[1] / np.maximum(1, n_runs)
        out[start:end, -1] = np.array([max(map(len, t.split("\n"))) for t in part]) / np.maximum(1, [len(t) for t in part])
    return out


@dataclass(frozen=True)
class QualityModel:
    """Scores rows of statistics; ``steps`` maps raw scores to calibrated ones."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    steps: tuple[np.ndarray, np.ndarray] = (np.array([0.0, 1.0]), np.array([0.0, 1.0]))

    def waves(self, rows: np.ndarray) -> np.ndarray:
        """Cosines whose products approximate a Gaussian kernel, and a constant."""
        inner = np.clip((rows - self.mean) / self.scale, -8, 8) @ self.directions + self.phases
        return np.hstack([np.sqrt(2 / WAVES) * np.cos(inner), np.ones((len(rows), 1))])

    def raw(self, rows: np.ndarray) -> np.ndarray:
        return self.waves(rows) @ self.weights

    def score(self, rows: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(rows), *self.steps)


def _rows(batch: pd.DataFrame) -> np.ndarray:
    return np.stack(batch["statistics"]) if len(batch) else np.zeros((0, N_STATISTICS))


def isotonic(at: np.ndarray, hits: np.ndarray, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pool adjacent violators: points (mean position, share of hits) of the best rising fit, with a light pull to one half."""
    pools: list[list[float]] = []
    for x, h, n in zip(at, hits, totals, strict=True):
        pools.append([x * n, h, n])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
    x, h, n = np.array(pools).T
    return x / n, (h + 0.5) / (n + 1)


def fit(labelled: DataFrame, max_rows: int = 100_000, width: float = 3.0, ridge: float = 1e-3, seed: int = 11) -> QualityModel:
    """A model from rows (statistics, label 0 or 1, pick long).

    About ``max_rows`` rows are used, chosen by ``pick``; a fifth of them only
    calibrate.  Each task sums its part of the normal equations.
    """
    share = max(1, -(-labelled.count() // max_rows))
    rows = labelled.where(F.pmod("pick", F.lit(share)) == 0).withColumn("part", F.pmod(F.xxhash64("pick"), F.lit(5)))
    sums = rows.agg(*[f(F.get("statistics", F.lit(i))) for f in (F.avg, F.stddev_pop) for i in range(N_STATISTICS)]).first()
    moments = np.array([x or 0.0 for x in sums]).reshape(2, -1)
    rng = np.random.default_rng(seed)
    shape = QualityModel(
        moments[0], np.maximum(moments[1], 1e-6), rng.normal(0, 1 / width, (N_STATISTICS, WAVES)), rng.uniform(0, 2 * np.pi, WAVES), np.full(WAVES + 1, 0.0)
    )

    def equations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((WAVES + 1, WAVES + 2))
        for batch in batches:
            waves = shape.waves(_rows(batch))
            total += waves.T @ np.column_stack([waves, batch["label"].to_numpy(float)])
        yield pd.DataFrame({"total": [total.tobytes()]})

    parts = rows.where("part > 0").select("statistics", "label").coalesce(16).mapInPandas(equations, "total binary").collect()
    total = sum((np.frombuffer(r.total).reshape(WAVES + 1, -1) for r in parts), np.zeros((WAVES + 1, WAVES + 2)))
    weights = np.linalg.solve(total[:, :-1] + ridge * max(1.0, total[-1, -2]) / WAVES * np.eye(WAVES + 1), total[:, -1])
    model = QualityModel(shape.mean, shape.scale, shape.directions, shape.phases, weights)
    binned = rows.where("part = 0").select("label", F.round(_apply(model.raw)("statistics") * BINS).alias("bin"))
    table = binned.groupBy("bin").agg(F.sum("label").alias("hits"), F.count("*").alias("n")).orderBy("bin").collect()
    if not table:
        return model
    steps = isotonic(*(np.array([float(r[i]) for r in table]) for i in range(3)))
    return QualityModel(*[getattr(model, f) for f in ("mean", "scale", "directions", "phases", "weights")], (steps[0] / BINS, steps[1]))


def _apply(score):
    def scored(rows: pd.Series) -> pd.Series:
        return pd.Series(score(np.stack(rows)) if len(rows) else [], dtype=float)

    return F.pandas_udf(scored, "double")


def held_out(doc_id: Column) -> Column:
    """A third of all ids, by checksum, that never teach."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def score_quality(documents: DataFrame, labels: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """How likely each document is of good quality.

    ``labels`` has (doc_id, quality 0 or 1); rows of ``held_out`` ids are not
    learnt from, and only the text counts as input.  Returns (doc_id, held_out,
    score 0 to 1, predicted 0 or 1), one row per input row; null and empty texts
    are scored by the same model.  Without labels of these documents
    every score is one half.
    """
    compute = lambda texts: [list(statistics(texts))]
    rows = stored(map_texts(documents, F.col("text"), ["doc_id"], "statistics array<double>", compute))
    marked = labels.select("doc_id", F.col("quality").alias("label")).where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id"))).distinct()
    labelled = rows.join(marked, "doc_id").select("statistics", "label", F.xxhash64("doc_id").alias("pick"))
    score = F.lit(0.5) if labelled.isEmpty() else F.least(F.lit(1.0), F.greatest(F.lit(0.0), _apply(fit(labelled, max_rows).score)("statistics")))
    return rows.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
