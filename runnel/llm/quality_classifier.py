"""Document quality from a linear classifier over naive Bayes features.

Each text becomes the set of its hashed byte n-grams. An n-gram counts as much as the log
ratio of how often it occurs in good and in bad texts; on these scaled indicators a linear
hinge-loss model is fitted by dual coordinate descent, and its margin is turned into a
probability with a logistic curve fitted on texts that the model did not see.

The fit uses at most ``max_per_class`` labelled texts of either class, chosen by hash. Feature
extraction for it and scoring run on Spark; only the sample's n-gram numbers reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.llm.common import is_held_out, sampled, ship_package
from runnel.sources.tables import read_table

BITS = 17
LENGTHS = (2, 3, 4)
SLICE = 1 << 20
AGAIN = "\x01"  # stands for a word that equals the one before it


def ngrams(text: str) -> np.ndarray:
    """The sorted hash numbers of all n-grams of bytes that occur in the text, with repeated words marked."""
    words = text.split(" ")
    marked = " ".join([AGAIN if word == before else word for before, word in zip([None, *words], words)])
    data = np.frombuffer(marked.encode("utf-8", "replace"), np.uint8)
    present = np.zeros(1 << BITS, bool)
    for start in range(0, len(data), SLICE):
        part = data[start:start + SLICE + max(LENGTHS) - 1].astype(np.uint32)
        rolling = part
        for n in range(2, max(LENGTHS) + 1):
            rolling = rolling[:-1] * np.uint32(0x01000193) + part[n - 1:]
            if n in LENGTHS:
                present[((rolling + np.uint32(n)) * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)] = True
    return np.flatnonzero(present)


@dataclass
class QualityModel:
    """``weights`` per n-gram, the squared ``ratios`` that make up a text's length as a vector, and the
    logistic curve ``slope`` and ``offset``. ``typical`` is the median squared length: it is added
    to that of every text, so that the few n-grams of a short text don't weigh as much as many."""

    weights: np.ndarray
    squares: np.ndarray
    typical: float
    slope: float
    offset: float

    def margin(self, grams: np.ndarray) -> float:
        return float(self.weights[grams].sum(dtype=np.float64)
                     / np.sqrt(self.squares[grams].sum(dtype=np.float64) + self.typical))

    def score(self, text: str) -> float:
        return float(_logistic(self.slope * self.margin(ngrams(text)) + self.offset))


def _logistic(x):
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def log_count_ratios(rows: list[np.ndarray], good: np.ndarray, smoothing: float = 1.0) -> np.ndarray:
    counts = np.full((2, 1 << BITS), smoothing)
    for grams, label in zip(rows, good):
        counts[int(label)][grams] += 1
    shares = counts / counts.sum(axis=1, keepdims=True)
    return np.log(shares[1] / shares[0])


def fit_hinge(rows: list[np.ndarray], values: list[np.ndarray], good: np.ndarray, cost: float = 1.0,
              passes: int = 15, seed: int = 7) -> np.ndarray:
    """Weights of the linear hinge-loss model, by dual coordinate descent."""
    weights, dual, signs = np.zeros(1 << BITS), np.zeros(len(rows)), np.where(good, 1.0, -1.0)
    caps = cost * len(rows) / (2 * np.maximum(1, np.where(good, good.sum(), (~good).sum())))  # both classes count alike
    bends = [max(v @ v, 1e-9) for v in values]
    order = np.random.default_rng(seed)
    for _ in range(passes):
        moved = 0.0
        for i in order.permutation(len(rows)):
            gradient = signs[i] * (weights[rows[i]] @ values[i]) - 1
            new = min(max(dual[i] - gradient / bends[i], 0.0), caps[i])
            if new != dual[i]:
                weights[rows[i]] += (new - dual[i]) * signs[i] * values[i]
                moved = max(moved, abs(new - dual[i]))
                dual[i] = new
        if moved < 1e-3:
            break
    return weights


def fit_curve(margins: np.ndarray, good: np.ndarray, importance: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset of the logistic curve from margins to probabilities, by Newton's method."""
    n_good, n_bad = importance[good].sum(), importance[~good].sum()
    aim = np.where(good, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    x, fit = np.column_stack([margins, np.ones(len(margins))]), np.zeros(2)
    for _ in range(steps):
        p = _logistic(x @ fit)
        slope = x.T @ (importance * (p - aim)) + 1e-3 * fit
        bend = (x * (importance * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        step = np.linalg.solve(bend, slope)
        fit -= step * min(1.0, 5 / max(np.abs(step).max(), 1e-9))
        if np.abs(step).max() < 1e-6:
            break
    return float(max(fit[0], 0.0)), float(fit[1])


def fit_quality(docs: DataFrame, labels: DataFrame, max_per_class: int = 2000) -> QualityModel:
    """Learn from ``labels`` (doc_id, quality 0 or 1) outside the held-out fold.

    Conflicting labels of one document go by their mean. Without two classes the model is a
    constant: the smoothed share of good labels.
    """
    ship_package(docs.sparkSession)
    known = (labels.filter(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id")))
             .groupBy("doc_id").agg((F.avg("quality") >= 0.5).alias("good")))
    sizes = {r.good: r.n for r in known.groupBy("good").agg(F.count("*").alias("n")).collect()}
    share = {c: min(1.0, max_per_class / n) for c, n in sizes.items()}
    chosen = sampled(known, F.col("doc_id"), F.when(F.col("good"), share.get(True, 1.0)).otherwise(share.get(False, 1.0)))
    grams = F.udf(lambda text: ngrams(text or "").astype("<i4").tobytes(), "binary")
    # About 2 * max_per_class ids, whatever the size of the corpus.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])
    sample = sample.select("doc_id", "good", grams("text").alias("grams")).toPandas().sort_values("doc_id")
    good = sample["good"].to_numpy(bool)
    n_good, n_bad = sizes.get(True, 0), sizes.get(False, 0)
    if min(good.sum(), (~good).sum()) < 5:
        return QualityModel(np.zeros(1 << BITS, np.float32), np.zeros(1 << BITS, np.float32), 1.0, 0.0,
                            float(np.log((n_good + 1) / (n_bad + 1))))
    rows = [np.frombuffer(g, "<i4") for g in sample["grams"]]
    seen = np.arange(len(rows)) % 5 != 0
    if min(good[~seen].sum(), (~good[~seen]).sum()) == 0:
        seen[:] = True
    importance = np.where(good, 1 / share.get(True, 1.0), 1 / share.get(False, 1.0))
    fitted = [r for r, s in zip(rows, seen) if s]
    ratios = log_count_ratios(fitted, good[seen])
    squares = ratios ** 2
    typical = float(np.median([squares[r].sum() for r in fitted])) + 1e-9
    values = [ratios[r] / np.sqrt(squares[r].sum() + typical) for r in fitted]
    weights = fit_hinge(fitted, values, good[seen])
    model = QualityModel((weights * ratios).astype(np.float32), squares.astype(np.float32), typical, 1.0, 0.0)
    unseen = ~seen if not seen.all() else seen
    margins = np.array([model.margin(r) for r, u in zip(rows, unseen) if u])
    model.slope, model.offset = fit_curve(margins, good[unseen], importance[unseen])
    return model


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """Add ``score`` (probability of good quality) and ``predicted`` (1 from ``threshold`` on).

    Null and empty texts have no n-grams and get the score of a zero margin. Every row is scored
    by its text alone.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(shared.value.score).astype(float)

    kept = [c for c in docs.columns if c.lower() not in ("score", "predicted")]
    # Tasks of Python workers hold a batch of whole texts, so the null text is scored as an empty one.
    return (docs.select(*kept, score(F.coalesce("text", F.lit(""))).alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def document_quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """The quality score of every document."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    model = fit_quality(docs, read_table(spark, base, "labels"))
    return score_quality(docs, model).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
