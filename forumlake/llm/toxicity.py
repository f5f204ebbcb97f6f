"""Toxicity scores from a linear classifier over character n-grams.

Each n-gram counts as its naive Bayes log-count ratio between the classes, and a logistic
regression weighs these.  What matters is whether an n-gram occurs once, twice or four times,
not its share of the text, so an insult counts as much in a long text as in a short one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forumlake.llm.words import with_texts
from forumlake.session import new_workspace

#: Labelled texts learned from at most.
FIT_SAMPLE = 20_000
LENGTHS = (4, 5, 6)
HASH_BITS = 20
#: An n-gram has a feature for each of these numbers of occurrences that a text reaches.
OCCURRENCES = (1, 2, 4)
FEATURES = len(OCCURRENCES) << HASH_BITS
#: N-grams that get a weight: those that tell the classes apart best.
MOST_FEATURES = 2048
LEAST_DOCUMENTS = 3
RIDGE = 1e-5
STEPS = 1000
_STEP = np.uint64(0x9E3779B97F4A7C15)


def ngrams(text: bytes) -> np.ndarray:
    """Hash buckets of the character n-grams of the lower-cased text, with repeats."""
    chars = np.frombuffer(f" {text.decode('utf-8', 'replace').lower()} ".encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    out = []
    for size in LENGTHS:
        n = len(chars) - size + 1
        if n > 0:
            rolled = np.full(n, size, np.uint64)
            for k in range(size):
                rolled = (rolled + chars[k : k + n]) * _STEP
                rolled ^= rolled >> np.uint64(29)
            out.append(rolled >> np.uint64(64 - HASH_BITS))
    return np.concatenate(out).astype(np.int64) if out else np.zeros(0, np.int64)


def features(buckets: np.ndarray) -> np.ndarray:
    """The features of a text with these n-grams, each once."""
    found, times = np.unique(buckets, return_counts=True)
    return np.concatenate([found[times >= k] + (i << HASH_BITS) for i, k in enumerate(OCCURRENCES)])


@dataclass
class Classifier:
    """``weights`` by feature, 0 where it says nothing."""

    bias: float
    weights: np.ndarray

    def __post_init__(self):
        self.telling = (self.weights.reshape(len(OCCURRENCES), -1) != 0).any(axis=0)

    def score(self, text: bytes) -> float:
        found = ngrams(text)
        found = features(found[self.telling[found]])
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[found].sum(dtype=np.float64), -500, 500))))


def _document_counts(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Texts of each class that hold an n-gram, over a task's rows."""
    counts = np.zeros((2, FEATURES), np.int32)
    for part in rows:
        for text, label in zip(part["text"], part["label"], strict=True):
            counts[label, features(ngrams(bytes(text)))] += 1
    found = np.flatnonzero(counts.any(axis=0))
    yield pd.DataFrame({"feature": found, "clean": counts[0, found], "toxic": counts[1, found]})


def _regress(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, labels: np.ndarray, width: int) -> tuple[float, np.ndarray]:
    """Ridge logistic regression on sparse rows by accelerated gradient steps; returns bias and weights."""
    balance = np.where(labels == 1, (labels == 0).sum() / (labels == 1).sum(), 1.0)  # both classes count alike
    balance /= balance.mean()
    norms = np.bincount(rows, values[columns] ** 2, len(labels))
    rate = 4 / (1 + np.quantile(norms, 0.99)) / balance.max()
    weights = ahead = np.zeros(width + 1)
    for step in range(STEPS):
        margin = np.bincount(rows, (ahead[:-1] * values)[columns], len(labels)) + ahead[-1]
        error = 1 / (1 + np.exp(-np.clip(margin, -500, 500))) - labels
        error *= balance
        slope = np.append(np.bincount(columns, error[rows], width) * values, error.sum()) / len(labels)
        slope[:-1] += RIDGE * ahead[:-1]
        moved = ahead - rate * slope
        ahead = moved + step / (step + 3) * (moved - weights)
        weights = moved
    return float(weights[-1]), weights[:-1]


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> Classifier:
    """Fit on up to FIT_SAMPLE documents that ``labels(doc_id, label)`` marks."""
    spark = docs.sparkSession
    sample = labels.orderBy(F.xxhash64("doc_id"), "label").limit(FIT_SAMPLE)
    folder = new_workspace(spark, "toxicity")
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    docs.join(F.broadcast(sample), "doc_id").select("doc_id", text.alias("text"), "label").write.parquet(folder)
    seen = spark.read.parquet(folder)
    sizes = {r["label"]: r["count"] for r in seen.groupBy("label").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    none = np.zeros(FEATURES, np.float32)
    if not toxic or not clean:
        return Classifier(float(np.log((toxic + 1) / (clean + 1))), none)

    counted = seen.mapInPandas(_document_counts, "feature long, clean long, toxic long")
    counted = counted.groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    ratio = F.log((F.col("toxic") + 1) / (toxic + 2)) - F.log((F.col("clean") + 1) / (clean + 2))
    telling = F.abs(F.col("toxic") / toxic - F.col("clean") / clean) * F.abs("ratio")
    best = (
        counted.where(F.col("toxic") + F.col("clean") >= LEAST_DOCUMENTS).withColumn("ratio", ratio)
        .orderBy(telling.desc(), "feature").limit(MOST_FEATURES).toPandas().sort_values("feature")
    )
    chosen, ratios = best["feature"].to_numpy(), best["ratio"].to_numpy()
    if not len(chosen):
        return Classifier(float(np.log((toxic + 1) / (clean + 1))), none)

    def present(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in rows:
            held = [np.flatnonzero(np.isin(chosen, features(ngrams(bytes(x))))).astype(np.int16) for x in part["text"]]
            yield pd.DataFrame({"label": part["label"], "held": held})

    table = seen.mapInPandas(present, "label int, held array<smallint>").toArrow().to_pandas()
    lengths = table["held"].map(len).to_numpy()
    columns = np.concatenate(table["held"].to_numpy()).astype(np.int64)
    rows = np.repeat(np.arange(len(table)), lengths)
    bias, weights = _regress(rows, columns, ratios, table["label"].to_numpy(np.float64), len(chosen))
    none[chosen] = weights * ratios
    return Classifier(bias, none)


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, score)`` for every row of ``docs(doc_id, text)``: 0 to 1, higher for toxic texts.

    Whole texts are read.  A null text is empty and gets the score of a text without n-grams;
    repeated rows get equal scores.  Without labelled texts of both classes every score is the
    same.  No documents give no rows.
    """
    # A fixed number of weights: 12 MB.
    model = docs.sparkSession.sparkContext.broadcast(learn_toxicity(docs, labels))

    def work(texts: list[bytes]) -> dict:
        classifier = model.value
        return {"score": [classifier.score(x) for x in texts]}

    return with_texts(docs, ["doc_id"], work, T.StructType([T.StructField("score", T.DoubleType())]))
