"""Replacing the sentiment scorer of a lake by a better one, and relabelling its facts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlake.functions.flags import post_text
from forumlake.functions.sentiment import ModelScorer, WordWeightScorer, code_label, label_code
from forumlake.operators import learning as ml
from forumlake.operators.dedup import first_delivery
from forumlake.plans.lake import PARTITION_COLUMNS, Lake, in_same_batches
from forumlake.plans.layers import lake_with_catalog, refresh
from forumlake.plans.scoring import folder_scorer, labelled_emotions
from forumlake.session import new_workspace
from forumlake.sources.tables import read_comments, read_posts, read_table

#: Where a lake notes its scorers, one row in a batch for each; the newest counts.
SCORERS = ("models", "sentiment")


@dataclass
class Contest:
    """How often each scorer agrees with the held-out labels, and the winner's changes to the stored facts."""

    current_accuracy: float
    new_accuracy: float
    changes: DataFrame


def keep_scorer(lake: Lake, scorer: WordWeightScorer | ModelScorer) -> None:
    """Make ``scorer`` the lake's current one."""
    stored = lake.stored(*SCORERS)
    number = 0 if stored is None else stored.agg(F.max("batch_id")).first()[0] + 1
    path = new_workspace(lake.spark, "sentiment-scorer")
    if isinstance(scorer, WordWeightScorer):
        weights = [scorer.priors, *zip(scorer.negative, scorer.positive, strict=True)]
        rows = [(i, float(a), float(b)) for i, (a, b) in enumerate(weights)]
        lake.spark.createDataFrame(rows, "slot int, negative double, positive double").write.parquet(path)
    else:
        scorer.model.write().save(path)
    note = lake.spark.createDataFrame([(type(scorer).__name__, path)], "kind string, path string")
    lake.write_batch(*SCORERS, note, number)


def current_scorer(lake: Lake) -> WordWeightScorer | ModelScorer:
    kind, path = lake.stored(*SCORERS).orderBy(F.desc("batch_id")).select("kind", "path").first()
    if kind == WordWeightScorer.__name__:
        (_, *priors), *weights = lake.spark.read.parquet(path).orderBy("slot").collect()
        return WordWeightScorer([w["negative"] for w in weights], [w["positive"] for w in weights], tuple(priors))
    return ModelScorer(PipelineModel.load(path), ml.MODEL_TEXT)


def promote(lake: Lake, labelled: DataFrame) -> Contest:
    """Fit a new model on the train rows of ``labelled(text_id, text, sentiment)``; if it beats the lake's current scorer
    on the test rows, it takes its place.  The winner then labels every stored fact."""
    path = new_workspace(lake.spark, "new-sentiment-model")
    predictions, _ = ml.train_sentiment(labelled, path)
    new_accuracy = predictions.agg(F.avg((F.col("predicted") == F.col("label")).cast("int"))).first()[0] or 0.0
    current = current_scorer(lake)
    held_out = current.score(ml.split_holdout(labelled).where("split = 'test'"), "text")
    agrees = F.coalesce(label_code(F.col("sentiment_label")) == F.col("sentiment"), F.lit(False))
    current_accuracy = held_out.agg(F.avg(agrees.cast("int"))).first()[0] or 0.0
    if new_accuracy > current_accuracy:
        current = ModelScorer(PipelineModel.load(path), ml.MODEL_TEXT)
        keep_scorer(lake, current)
    return Contest(current_accuracy, new_accuracy, relabel(lake, current))


def relabel(lake: Lake, scorer) -> DataFrame:
    """Label all stored facts with ``scorer``: ``(kind, old_label, new_label, n)``.

    Only the batches in which a label changes are written again, with all other values as they were.
    """
    posts = first_delivery(lake.read("silver", "posts"), columns=["title", "selftext"]).select("id", post_text(F.col("title"), F.col("selftext")).alias("text"))
    comments = first_delivery(lake.read("silver", "comments"), columns=["body"]).select("id", F.col("body").alias("text"))
    counts = []
    for kind, texts in (("post", posts), ("comment", comments)):
        table, key = f"fact_{kind}s", f"{kind}_key"
        stored = lake.stored("gold", table)
        labels = scorer.score(texts, "text").select(F.col("id").alias(key), label_code(F.col("sentiment_label")).alias("_new"))
        both = stored.join(labels, key).select(*stored.columns, "_new").checkpoint()
        counts.append(both.groupBy("sentiment_key", "_new").agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(kind).alias("kind"), code_label(F.col("sentiment_key")).alias("old_label"), code_label(F.col("_new")).alias("new_label"), "n"))
        touched = both.where(~F.col("sentiment_key").eqNullSafe(F.col("_new")))
        rows = in_same_batches(both, touched).withColumn("sentiment_key", F.col("_new")).select(*stored.columns)
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*PARTITION_COLUMNS).parquet(lake.path("gold", table))
    return counts[0].unionByName(counts[1])


def promote_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill a lake whose facts the folder's scorer labels, let a newly fitted model challenge it, and relabel the facts."""
    lake = lake_with_catalog(spark, "relabelled")
    scorer = folder_scorer(spark, data_dir)
    refresh(lake, read_posts(spark, data_dir), read_comments(spark, data_dir), scorer=scorer)
    keep_scorer(lake, scorer)
    contest = promote(lake, labelled_emotions(read_table(spark, data_dir, "emotion_texts"), read_table(spark, data_dir, "emotion_names")))
    print(f"held-out accuracy: current scorer {contest.current_accuracy:.4f}, new model {contest.new_accuracy:.4f}")
    return contest.changes
