"""Quality scores learnt from preference pairs (Bradley-Terry model).

A document of label 1 is preferred to one of label 0. The chance that a
document wins against another is the logistic function of the difference of
their scores, and a score is a weighted sum of text features; so the weights
follow from a logistic regression, without intercept, on the differences of
the features of preferred and other documents.

The model is fitted on a bounded sample: at most ``MAX_ROWS_PER_LABEL``
documents of each label, those with the smallest hash of their id, in
``PAIRS`` pairs. The cutoff between good and bad is a quantile of the
sample's scores, the one that separates the labels best.

Nulls: a null text is scored as an empty one; rows whose label or id is null
are not used for fitting. With only one of the labels present there are no
pairs, all weights are 0 and every document gets the same score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aviary.llm.measures import text_measures

MAX_ROWS_PER_LABEL = 10_000
PAIRS = 40_000
RIDGE = 1e-3
STEPS = 25
#: Score of a document that lies exactly on the cutoff.
CUTOFF_SCORE = 0.3


def share(above: Column, below: Column) -> Column:
    return above / F.greatest(below, F.lit(1))


def features(m: Column) -> list[Column]:
    """Numeric features of a text from its ``text_measures``."""
    return [
        F.log1p(m["n_words"]),
        share(m["word_chars"], m["n_words"]),
        F.log1p(10 * share(m["n_symbols"], m["n_words"])),
        share(m["n_symbols"], m["n_words"]),
        share(m["n_exclaims"], m["n_words"]),
        share(m["n_dup_lines"], m["n_lines"]),
        share(m["n_repeat_words"], m["n_words"]),
        share(m["n_distinct_words"], m["n_words"]),
        share(m["n_top_word"], m["n_words"]),
        share(m["n_upper"], m["n_upper"] + m["n_lower"]),
        F.log1p(share(m["n_words"], m["n_lines"])),
    ]


@dataclass(frozen=True)
class Ranking:
    """Weights of the raw features, the cutoff of their sum and the scale of the scores."""

    weights: tuple[float, ...]
    cutoff: float
    scale: float

    def score(self, measures: Column) -> Column:
        """0 to 1, ``CUTOFF_SCORE`` at the cutoff."""
        total = sum((F.lit(w) * f for w, f in zip(self.weights, features(measures))), F.lit(0.0))
        odds = F.lit(CUTOFF_SCORE / (1 - CUTOFF_SCORE)) * F.exp((total - self.cutoff) / self.scale)
        return F.when(odds > 1e12, 1.0).otherwise(odds / (1 + odds))


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def fit_pairs(differences: np.ndarray) -> np.ndarray:
    """Newton steps for the logistic loss on feature differences (preferred minus other)."""
    weights = np.zeros(differences.shape[1])
    for _ in range(STEPS):
        lost = logistic(-differences @ weights)
        slope = differences.T @ lost / len(differences) - RIDGE * weights
        bend = (differences * (lost * (1 - lost))[:, None]).T @ differences / len(differences)
        weights += np.linalg.solve(bend + RIDGE * np.eye(len(weights)), slope)
    return weights


def best_quantile(scores: np.ndarray, good: np.ndarray) -> float:
    """The quantile of ``scores`` below which lie the bad and above which lie the good, as far as possible.

    Of equally good quantiles the middle one counts.
    """
    order = np.argsort(scores, kind="stable")
    ranked, bad = scores[order], ~good[order]
    right = np.concatenate([[0], np.cumsum(bad)]) / max(1, bad.sum())
    right += 1 - np.concatenate([[0], np.cumsum(~bad)]) / max(1, (~bad).sum())
    best = np.flatnonzero(right >= right.max() - 1e-12)
    place = int(best[len(best) // 2])
    return float((ranked[max(0, place - 1)] + ranked[min(place, len(ranked) - 1)]) / 2)


def fit(rows: np.ndarray, good: np.ndarray, seed: int = 7) -> Ranking:
    """Fit on one row of features per labelled document."""
    width = rows.shape[1] if rows.ndim == 2 else len(features(F.lit(None)))
    if good.all() or not good.any():
        return Ranking((0.0,) * width, 0.0, 1.0)
    centre, spread = rows.mean(axis=0), rows.std(axis=0)
    scaled = (rows - centre) / np.where(spread > 0, spread, 1)
    rng = np.random.default_rng(seed)
    winners, losers = scaled[good], scaled[~good]
    pairs = winners[rng.integers(len(winners), size=PAIRS)] - losers[rng.integers(len(losers), size=PAIRS)]
    weights = fit_pairs(pairs) / np.where(spread > 0, spread, 1)
    scores = rows @ weights
    return Ranking(tuple(weights.tolist()), best_quantile(scores, good), max(1e-9, float(scores.std()) / 4))


def train(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS_PER_LABEL) -> Ranking:
    """Fit on ``docs`` (doc_id, text) with ``labels`` (doc_id, quality 0 or 1)."""
    mix = F.xxhash64("doc_id")
    chosen = [
        labels.where((F.col("quality") == label) & F.col("doc_id").isNotNull())
        .groupBy("doc_id").agg(F.max("quality").alias("quality"))
        .orderBy(mix, "doc_id").limit(max_rows)
        for label in (0, 1)
    ]
    # At most 2 * max_rows pairs of numbers, so the broadcast has a fixed bound.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
    measured = sample.select("doc_id", "quality", text_measures("text").alias("m"))
    rows = measured.select("doc_id", F.array(F.col("quality").cast("double"), *(f.cast("double") for f in features(F.col("m")))).alias("row"))
    # Rows that share an id count once, so no more rows come back than were chosen.
    rows = rows.groupBy("doc_id").agg(F.min("row").alias("row")).orderBy("doc_id")
    got = np.array([row.row for row in rows.collect()], dtype=float)
    if not len(got):
        return fit(np.zeros((0, 0)), np.zeros(0, dtype=bool))
    return fit(got[:, 1:], got[:, 0] == 1)


def rank(docs: DataFrame, ranking: Ranking) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1 from the cutoff up) of every document."""
    scored = docs.select("doc_id", text_measures("text").alias("m"))
    return scored.select("doc_id", ranking.score(F.col("m")).alias("score")).withColumn(
        "predicted", (F.col("score") >= CUTOFF_SCORE).cast("int")
    )
