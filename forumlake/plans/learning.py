"""Text-model jobs: preparing labelled text, training, evaluating and labelling posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlake.functions.flags import post_text
from forumlake.functions.sentiment import DEFAULT_SCORER, LABEL_CODES
from forumlake.operators import learning as ml
from forumlake.operators.dedup import first_delivery
from forumlake.plans.scoring import folder_scorer, labelled_emotions
from forumlake.session import new_workspace
from forumlake.sources.tables import read_posts, read_table


def emotion_to_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.emotion_to_sentiment(read_table(spark, data_dir, "emotion_texts"), read_table(spark, data_dir, "emotion_names"))


def split_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.split_holdout(read_table(spark, data_dir, "topic_texts")).select("text_id", "split")


def multi_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    texts = read_table(spark, data_dir, "topic_texts")
    return texts.select("text_id", ml.multi_hot(F.col("label")).alias("target"))


def encode_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model input for every emotion and topic text: 128 token ids and a mask."""
    emotion = read_table(spark, data_dir, "emotion_texts").select(F.lit("emotion").alias("corpus"), "text_id", "text")
    topic = read_table(spark, data_dir, "topic_texts").select(F.lit("topic").alias("corpus"), "text_id", "text")
    return ml.encode_text(emotion.unionByName(topic)).select("corpus", "text_id", "input_ids", "attention_mask")


def _labelled_emotions(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_emotions(read_table(spark, data_dir, "emotion_texts"), read_table(spark, data_dir, "emotion_names"))


def train_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the sentiment model on the train split; predictions for the test split.

    The fitted model is saved under the shared folder and reloaded for the
    predictions; the final training loss is logged to stdout.
    """
    path = f"{new_workspace(spark, 'sentiment-model')}/model"
    scored, loss = ml.train_sentiment(_labelled_emotions(spark, data_dir), path)
    print(f"sentiment model saved to {path}; final training loss {loss:.6f}")
    return scored


def _topic_fit(spark: SparkSession, data_dir: str):
    path = f"{new_workspace(spark, 'topic-model')}/model"
    return ml.train_topics(read_table(spark, data_dir, "topic_texts"), path)


def train_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit topic models, keep the best by held-out micro-F1, save and reload it;
    predictions for the test split."""
    predictions, _ = _topic_fit(spark, data_dir)
    return predictions.select("text_id", "probs", "topics")


def multilabel_f1(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Micro and macro F1 on the test split, of the model saved at ``model_path`` or else of one fitted now."""
    if model_path is None:
        predictions, _ = _topic_fit(spark, data_dir)
        return ml.f1_scores(predictions)
    test = ml.split_holdout(read_table(spark, data_dir, "topic_texts")).where("split = 'test'")
    scored = ml.TopicModel.load(model_path).probabilities(test.withColumn("target", ml.multi_hot(F.col("label"))))
    return ml.f1_scores(scored.withColumn("topics", ml.selected_topics(F.col("probs"))))


def _topic_model(spark: SparkSession, data_dir: str, model_path: str | None) -> ml.TopicModel:
    return ml.TopicModel.load(model_path) if model_path else _topic_fit(spark, data_dir)[1]


def _topic_names(spark: SparkSession, data_dir: str) -> list[str]:
    # The topic vocabulary is a fixed list of a few dozen names.
    rows = read_table(spark, data_dir, "topic_names").orderBy("label_id").collect()
    return [r["name"] for r in rows]


def _post_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = first_delivery(read_posts(spark, data_dir), columns=["title", "selftext"])
    return posts.select(F.col("id").alias("post_key"), post_text(F.col("title"), F.col("selftext")).alias("text"))


def predict_topics(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Topic names at or above 0.3 and all topic probabilities for every post, by a saved model if one is given."""
    model = _topic_model(spark, data_dir, model_path)
    names = _topic_names(spark, data_dir)
    scored = model.probabilities(_post_texts(spark, data_dir))
    return scored.select(
        "post_key", ml.topic_names_of(ml.selected_topics(F.col("probs")), names).alias("topics"), "probs"
    )


def label_posts(spark: SparkSession, data_dir: str, scorer=None, model_path: str | None = None) -> DataFrame:
    """Sentiment label and topic names for every post, written as the labelled post table."""
    scorer = scorer or folder_scorer(spark, data_dir)
    model = _topic_model(spark, data_dir, model_path)
    names = _topic_names(spark, data_dir)
    scored = scorer.score(model.probabilities(_post_texts(spark, data_dir)), "text")
    labelled = scored.select(
        "post_key", "sentiment_label", ml.topic_names_of(ml.selected_topics(F.col("probs")), names).alias("topics")
    )
    folder = f"{new_workspace(spark, 'labelled-posts')}/posts"
    labelled.write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


def teacher_labels(spark: SparkSession, data_dir: str, teacher=None) -> DataFrame:
    """Label each distinct emotion text once with a teacher scorer and give every
    row its text's label; unknown or failed answers become neutral."""
    teacher = teacher or DEFAULT_SCORER
    texts = read_table(spark, data_dir, "emotion_texts").select("text_id", "text")
    distinct = texts.select("text").distinct()
    labelled = teacher.score(distinct, "text").select("text", "sentiment_label")
    joined = texts.join(labelled, texts["text"].eqNullSafe(labelled["text"]), "left").drop(labelled["text"])
    label = F.coalesce(F.col("sentiment_label"), F.lit("neutral"))
    code = F.lit(None).cast("int")
    for name, value in reversed(list(LABEL_CODES.items())):
        code = F.when(label == name, F.lit(value)).otherwise(code)
    return joined.select("text_id", label.alias("teacher_label"), code.alias("sentiment"))
