"""Text models: sentiment from emotion-labelled text, topics from multi-label text.

Training data are prepared with built-in functions (label mapping, seeded
hash split, multi-hot targets).  Topics and the default sentiment scorer are
learned by counting words per class in one pass and applied as column
expressions; a second sentiment model is MLlib's logistic regression over
hashed words.  Fitted models are saved and reloaded for scoring.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlake.functions import text as textfn
from forumlake.functions.lookup import lookup_table
from forumlake.functions.sentiment import WordWeightScorer, feature_slots, words

# Emotion names whose texts count as negative (code 0) and as positive (code 2); all others are neutral (1).
NEGATIVE_EMOTIONS = ["anger", "annoyance", "disapproval", "disgust", "fear", "sadness"]
POSITIVE_EMOTIONS = ["joy", "love", "admiration", "approval", "gratitude", "relief", "pride", "excitement"]

N_TOPICS = 19
TOPIC_THRESHOLD = 0.3
HOLDOUT_SEED = 42
TEST_FRACTION = 0.2
#: Slots that words are hashed to.  Fitting keeps a few dozen vectors of this length on the driver per model.
FEATURES = 1 << 16
#: Slots for the weights of words and word pairs, which every scoring task holds.
WORD_SLOTS = 1 << 16


# ---------------------------------------------------------------- preparation

def emotion_to_sentiment(texts: DataFrame, names: DataFrame) -> DataFrame:
    """``(text_id, sentiment)``: the class of each text's first emotion label."""
    first = texts.select("text_id", F.try_element_at(F.col("labels"), F.lit(1)).alias("_first"))
    # The emotion vocabulary is a fixed list of label names (a few dozen rows).
    vocab = F.broadcast(names.select(F.col("label_id").alias("_first"), F.col("name")))
    named = first.join(vocab, "_first", "left")
    code = (
        F.when(F.col("name").isin(*NEGATIVE_EMOTIONS), F.lit(0))
        .when(F.col("name").isin(*POSITIVE_EMOTIONS), F.lit(2))
        .otherwise(F.lit(1))
    )
    return named.select("text_id", code.cast("int").alias("sentiment"))


def holdout_split(id_col: Column, seed: int = HOLDOUT_SEED, test_fraction: float = TEST_FRACTION) -> Column:
    """'test' or 'train' from a seeded hash of the id: the same for any partitioning or row order."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), id_col), F.lit(1_000_000))
    return F.when(bucket < F.lit(int(test_fraction * 1_000_000)), F.lit("test")).otherwise(F.lit("train"))


def split_holdout(df: DataFrame, id_col: str = "text_id", seed: int = HOLDOUT_SEED,
                  test_fraction: float = TEST_FRACTION) -> DataFrame:
    return df.withColumn("split", holdout_split(F.col(id_col), seed, test_fraction))


def multi_hot(labels: Column, n: int = N_TOPICS) -> Column:
    """``n`` 0/1 integers; place i is 1 when i occurs among the labels (others ignored)."""
    safe = F.coalesce(labels, F.array().cast("array<int>"))
    return F.transform(
        F.sequence(F.lit(0), F.lit(n - 1)),
        lambda i: F.when(F.coalesce(F.array_contains(safe, i), F.lit(False)), F.lit(1)).otherwise(F.lit(0)),
    )


def encode_text(df: DataFrame, text_col: str = "text", length: int = textfn.DEFAULT_LENGTH) -> DataFrame:
    """Add ``input_ids`` (``length`` token ids) and ``attention_mask``."""
    ids = textfn.token_ids(F.col(text_col), length)
    return df.withColumn("input_ids", ids).withColumn("attention_mask", textfn.attention_mask(F.col("input_ids")))


MODEL_TEXT = "_model_text"


def _features(size: int) -> list:
    return [
        RegexTokenizer(inputCol=MODEL_TEXT, outputCol="_tokens", pattern=r"[\p{L}\p{N}']+", gaps=False),
        HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=size),
        IDF(inputCol="_tf", outputCol="features", minDocFreq=2),
    ]


# ---------------------------------------------------------------- sentiment

def learn_word_weights(labelled: DataFrame, slots: int = WORD_SLOTS, least_texts: int = 5, shrinkage: float = 5.0) -> WordWeightScorer:
    """A sentiment scorer from ``(text, sentiment)``, by how often each word and word pair occurs with each class.

    Features of fewer than ``least_texts`` texts get no weight; the shares of the others are drawn towards those of
    all texts as if ``shrinkage`` more texts held them.  One pass counts everything; ``slots`` rows at most reach
    the driver.
    """
    per_class = [F.count_if(F.col("sentiment") == code).alias(str(code)) for code in range(3)]
    rows = labelled.where("text is not null")
    totals = np.array(rows.agg(*per_class).first(), float) + 1
    shares = totals / totals.sum()
    each = rows.select("sentiment", F.explode(feature_slots(F.col("text"), slots)).alias("slot"))
    counts = each.groupBy("slot").agg(*per_class).where(F.col("0") + F.col("1") + F.col("2") >= least_texts).toPandas()
    seen = counts[["0", "1", "2"]].to_numpy(float)
    odds = np.log((seen + shrinkage * shares) / shares)
    weights = np.zeros((slots, 3))
    weights[counts["slot"].to_numpy(int)] = odds - odds[:, 1:2]
    priors = np.log(shares / shares[1])
    return WordWeightScorer(weights[:, 0].tolist(), weights[:, 2].tolist(), (priors[0], priors[2]))


def train_sentiment(labelled: DataFrame, model_path: str, reg_param: float = 0.01, max_iter: int = 60,
                    features: int = FEATURES):
    """Fit a 3-class model on the train rows of ``(text_id, text, sentiment)``.

    Returns ``(test_predictions, training_loss)``; the fitted pipeline is saved
    to ``model_path`` and the predictions come from the reloaded copy.
    """
    rows = split_holdout(labelled).withColumns(
        {"label": F.col("sentiment").cast("double"), MODEL_TEXT: F.coalesce(F.col("text"), F.lit(""))}
    )
    train = rows.where(F.col("split") == "train")
    lr = LogisticRegression(family="multinomial", regParam=reg_param, maxIter=max_iter, elasticNetParam=0.0)
    model = Pipeline(stages=[*_features(features), lr]).fit(train)
    history = model.stages[-1].summary.objectiveHistory
    model.write().overwrite().save(model_path)
    reloaded = PipelineModel.load(model_path)
    test = rows.where(F.col("split") == "test")
    probs = vector_to_array(F.col("probability"))
    p0, p1, p2 = probs[0], probs[1], probs[2]
    predicted = F.when((p0 >= p1) & (p0 >= p2), 0).when(p1 >= p2, 1).otherwise(2)
    scored = reloaded.transform(test).select(
        "text_id", F.col("sentiment").alias("label"), predicted.cast("int").alias("predicted"),
        p0.alias("p_negative"), p1.alias("p_neutral"), p2.alias("p_positive"),
    )
    return scored, float(history[-1]) if history else float("nan")


# ---------------------------------------------------------------- topics

class TopicModel:
    """Topic probabilities from the words that set a topic's texts apart.

    ``base`` holds the log odds of each topic in a text without such words, ``odds`` what each of them adds.
    """

    def __init__(self, base: list[float], odds: dict[str, list[float]]):
        self.base = base
        self.odds = odds

    def probabilities(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``probs``: one probability per topic, in topic order."""
        look_up = lookup_table(self.odds)
        found = F.filter(F.transform(F.array_distinct(words(F.coalesce(F.col(text_col), F.lit("")))), look_up), lambda x: x.isNotNull())
        start = F.array(*(F.lit(float(x)) for x in self.base))
        total = F.aggregate(found, start, lambda sums, more: F.zip_with(sums, more, lambda x, y: x + y))
        return df.withColumn("probs", F.transform(total, lambda x: 1 / (1 + F.exp(-x))))

    def save(self, path: str) -> None:
        """One row per word; the row without a word holds ``base``."""
        rows = [(None, self.base), *self.odds.items()]
        SparkSession.active().createDataFrame(rows, "word string, odds array<double>").coalesce(1).write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, path: str) -> "TopicModel":
        odds = {r["word"]: list(r["odds"]) for r in SparkSession.active().read.parquet(path).collect()}
        return cls(odds.pop(None), odds)


def selected_topics(probs: Column, threshold: float = TOPIC_THRESHOLD) -> Column:
    """Topic ids whose probability is at least the threshold, ascending."""
    return F.filter(F.sequence(F.lit(0), F.size(probs) - 1), lambda i: probs[i] >= F.lit(threshold))


def f1_scores(predicted: DataFrame, n: int = N_TOPICS) -> DataFrame:
    """Micro and macro F1 of ``topics`` (predicted ids) against ``target`` (multi-hot).

    Counts per topic come from one aggregation over (row, topic) pairs; the
    averaging runs over the ``n`` per-topic rows.
    """
    pairs = predicted.select(F.posexplode(F.col("target")).alias("topic", "truth"), "topics")
    hit = F.coalesce(F.array_contains(F.col("topics"), F.col("topic")), F.lit(False))
    truth = F.col("truth") == 1
    per_topic = pairs.groupBy("topic").agg(
        F.count_if(hit & truth).alias("tp"), F.count_if(hit & ~truth).alias("fp"), F.count_if(~hit & truth).alias("fn")
    )
    denom = 2 * F.col("tp") + F.col("fp") + F.col("fn")
    per_topic = per_topic.withColumn("f1", F.when(denom > 0, 2 * F.col("tp") / denom).otherwise(F.lit(0.0)))
    totals = per_topic.agg(
        F.sum("tp").alias("tp"), F.sum("fp").alias("fp"), F.sum("fn").alias("fn"), F.sum("f1").alias("f1_sum")
    )
    micro_denom = 2 * F.col("tp") + F.col("fp") + F.col("fn")
    return totals.select(
        F.when(micro_denom > 0, 2 * F.col("tp") / micro_denom).otherwise(F.lit(0.0)).cast("double").alias("micro_f1"),
        (F.coalesce(F.col("f1_sum"), F.lit(0.0)) / F.lit(n)).cast("double").alias("macro_f1"),
    )


def _topic_words(train: DataFrame, strictness: float, least_texts: int) -> tuple[pd.DataFrame, np.ndarray]:
    """In one pass for all topics: the words much more frequent in some topic's texts, with ``texts`` that hold them and
    ``per_topic`` those of each topic; and each topic's share of all texts."""
    per_topic = F.array(*(F.sum(F.col("target")[i]) for i in range(N_TOPICS))).alias("per_topic")
    n, totals = train.agg(F.count(F.lit(1)), per_topic).first()
    shares = (np.array([x or 0 for x in totals]) + 0.5) / (n + 1)
    each = train.select("target", F.explode(F.array_distinct(words(F.col("text")))).alias("word"))
    counts = each.groupBy("word").agg(F.count(F.lit(1)).alias("texts"), per_topic).where(F.col("texts") >= least_texts)
    expected = F.array(*(F.lit(float(x)) for x in shares))
    apart = F.exists(
        F.zip_with("per_topic", expected, lambda seen, p: (seen - F.col("texts") * p) / F.sqrt(F.col("texts") * p * (1 - p))), lambda z: z > strictness
    )
    return counts.where(apart).orderBy("word").toPandas(), shares


def train_topics(texts: DataFrame, model_path: str, strictness: tuple[float, ...] = (3, 5, 8), least_texts: int = 5, shrinkage: float = 5.0):
    """Fit all topics together on the train rows, save the candidate with the best held-out micro-F1 and reload it.

    A word speaks for a topic if its texts have the topic more often than chance explains: by more than
    ``strictness`` standard deviations, of which each value gives a candidate.  Its log odds come from the share of
    those texts, drawn towards the share of all texts as if ``shrinkage`` more held the word.  Only words that
    speak for a topic reach the driver.

    Returns ``(test_predictions, kept_model)``; predictions have ``text_id``, ``probs``, ``topics`` and ``target``.
    """
    rows = split_holdout(texts).withColumn("target", multi_hot(F.col("label")))
    found, shares = _topic_words(rows.where("split = 'train'"), min(strictness), least_texts)
    test = rows.where("split = 'test'")
    seen = np.stack(found["per_topic"].to_numpy()) if len(found) else np.zeros((0, N_TOPICS))
    held = found["texts"].to_numpy(float)[:, None]
    z = (seen - held * shares) / np.sqrt(held * shares * (1 - shares))
    share = (seen + shrinkage * shares) / (held + shrinkage)
    base = np.log(shares / (1 - shares))
    best = None
    for least in strictness:
        odds = np.where(z > least, np.log(share / (1 - share)) - base, 0)
        candidate = TopicModel(base.tolist(), {w: x.tolist() for w, x in zip(found["word"], odds, strict=True) if x.any()})
        micro = f1_scores(candidate.probabilities(test).withColumn("topics", selected_topics(F.col("probs")))).first()["micro_f1"]
        if best is None or micro > best[0]:
            best = (micro, candidate)
    best[1].save(model_path)
    kept = TopicModel.load(model_path)
    predictions = kept.probabilities(test).withColumn("topics", selected_topics(F.col("probs")))
    return predictions.select("text_id", "probs", "topics", "target"), kept


def topic_names_of(ids: Column, names: list[str]) -> Column:
    vocab = F.array(*[F.lit(n) for n in names])
    return F.transform(ids, lambda i: vocab[i])
