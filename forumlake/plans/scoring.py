"""The sentiment scorer that jobs over a folder of tables use unless they are given one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forumlake.functions.sentiment import DEFAULT_SCORER
from forumlake.operators import learning as ml
from forumlake.sources.tables import read_if_written, table_path


def labelled_emotions(texts: DataFrame, names: DataFrame) -> DataFrame:
    """``(text_id, text, sentiment)`` of the emotion texts."""
    return texts.select("text_id", "text").join(ml.emotion_to_sentiment(texts, names), "text_id")


def folder_scorer(spark: SparkSession, data_dir: str):
    """A scorer learned from the train rows of the folder's emotion texts; the word lists where it has none.

    Held-out rows stay unseen, so that the scorer can be compared with others on them.
    """
    texts, names = (read_if_written(spark, table_path(data_dir, t)) for t in ("emotion_texts", "emotion_names"))
    if texts is None or names is None:
        return DEFAULT_SCORER
    return ml.learn_word_weights(ml.split_holdout(labelled_emotions(texts, names)).where("split = 'train'"))
