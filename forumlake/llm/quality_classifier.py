"""Quality scores from a regularised quadratic discriminant over document statistics."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forumlake.llm.statistics import STATISTICS, with_statistics
from forumlake.session import new_workspace

#: Words of an average text mixed into every text, so that rates of short texts stay moderate.
PRIOR_WORDS = 8
#: Shares of the pooled covariance, and of its diagonal, mixed into that of each class.
POOLED, DIAGONAL = 0.5, 0.05
THRESHOLD = 0.7
FEATURES = 10


def features(stats: np.ndarray) -> np.ndarray:
    """Roughly normal features, FEATURES for each row of statistics: log length, log word length and square roots of rates."""
    s = dict(zip(STATISTICS, stats.reshape(-1, len(STATISTICS)).T.astype(np.float64), strict=True))
    words, lines = s["n_words"] + PRIOR_WORDS, s["n_lines"] + 1
    chars = s["word_chars"] + 5 * PRIOR_WORDS
    return np.column_stack(
        [
            np.log(words),
            np.log(chars / words),
            np.sqrt(s["n_symbols"] / words),
            np.sqrt(s["n_exclaim"] / words),
            np.sqrt(s["n_repeat_words"] / words),
            np.sqrt(s["n_dup_lines"] / lines),
            np.log((s["n_distinct_words"] + PRIOR_WORDS) / words),
            np.sqrt((s["n_upper"] + 0.1 * PRIOR_WORDS) / chars),
            np.sqrt(s["n_digits"] / chars),
            np.sqrt((s["n_stops"] + 0.1 * PRIOR_WORDS) / words),
        ]
    )


@dataclass
class Discriminant:
    """Per class: log share, mean and inverse Cholesky factor of the covariance.  Without both classes the score is a constant."""

    constant: float
    classes: list[tuple[float, np.ndarray, np.ndarray]]

    def score(self, x: np.ndarray) -> np.ndarray:
        if len(self.classes) < 2:
            return np.full(len(x), self.constant)
        density = [
            share - 0.5 * (((x - mean) @ inverse.T) ** 2).sum(axis=1) + np.log(np.diag(inverse)).sum()
            for share, mean, inverse in self.classes
        ]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -700, 700)))


def _moments(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Count, sum and sum of products of the features by class, over a task's rows."""
    total = {k: np.zeros((FEATURES + 1, FEATURES + 1)) for k in (0, 1)}
    for part in rows:
        x = features(np.array(part["_stats"].tolist(), np.int64))
        x = np.column_stack([np.ones(len(x)), x])
        for k in total:
            chosen = x[part["label"].to_numpy() == k]
            total[k] += chosen.T @ chosen
    yield pd.DataFrame({"label": list(total), "m": [m.ravel() for m in total.values()]})


def fit(stats: DataFrame, labels: DataFrame) -> Discriminant:
    """Learn from all ``labels(doc_id, label)`` whose document is in ``stats(doc_id, _stats)``."""
    found = stats.select("doc_id", "_stats").join(labels, "doc_id").select("label", "_stats")
    parts = found.mapInPandas(_moments, "label int, m array<double>").select("label", F.posexplode("m").alias("i", "v"))
    table = parts.groupBy("label", "i").agg(F.sum("v").alias("v")).toPandas()  # 2 x 11 x 11 sums
    sums = {k: t.sort_values("i")["v"].to_numpy().reshape(FEATURES + 1, -1) for k, t in table.groupby("label")}
    counts = [sums[k][0, 0] if k in sums else 0.0 for k in (0, 1)]
    constant = (counts[1] + 1) / (sum(counts) + 2)
    if min(counts) < 2:
        return Discriminant(constant, [])
    means = [sums[k][0, 1:] / counts[k] for k in (0, 1)]
    spread = [sums[k][1:, 1:] / counts[k] - np.outer(means[k], means[k]) for k in (0, 1)]
    pooled = sum(n * s for n, s in zip(counts, spread, strict=True)) / sum(counts)
    classes = []
    for n, mean, own in zip(counts, means, spread, strict=True):
        mixed = (1 - POOLED) * own + POOLED * pooled
        mixed = (1 - DIAGONAL) * mixed + DIAGONAL * np.diag(np.diag(pooled)) + 1e-6 * np.eye(FEATURES)
        classes.append((float(np.log(n / sum(counts))), mean, np.linalg.inv(np.linalg.cholesky(mixed))))
    return Discriminant(constant, classes)


def score_quality(docs: DataFrame, labels: DataFrame, keep: list[str], score: str = "score") -> DataFrame:
    """The ``keep`` columns of every row of ``docs`` and its quality: 0 to 1, higher for better texts.

    Learns from ``labels(doc_id, label)``.  Null and empty texts are scored as texts of no words;
    repeated rows get equal scores.  Without two labelled documents of either class every score
    is the share of good ones, counted with one more of each.  No documents give no rows.
    """
    folder = new_workspace(docs.sparkSession, "quality")
    with_statistics(docs, list(dict.fromkeys([*keep, "doc_id"]))).write.parquet(folder)
    stats = docs.sparkSession.read.parquet(folder)
    model = fit(stats, labels)

    @F.pandas_udf(T.DoubleType())
    def value(rows: pd.Series) -> pd.Series:
        return pd.Series(model.score(features(np.array(rows.tolist(), np.int64))))

    return stats.select(*keep, value("_stats").alias(score))


def good_documents(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score at least ``threshold``, with their own columns."""
    score = "_quality_score"
    return score_quality(docs, labels, docs.columns, score).where(F.col(score) >= threshold).drop(score)
