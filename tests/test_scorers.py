"""Pluggable sentiment scorers: word lists, learned word weights and a Python batch function."""

import pandas as pd
from pyspark.sql import functions as F

from forumlake.functions.sentiment import DEFAULT_SCORER, BatchFunctionScorer, LexiconScorer, WordWeightScorer, label_code
from forumlake.operators.learning import learn_word_weights, split_holdout
from forumlake.plans.scoring import folder_scorer, labelled_emotions
from forumlake.sources.tables import read_table


def test_lexicon_scorer(spark):
    # Short texts made up for the test.
    df = spark.createDataFrame([("1", "I love this, great work"), ("2", "awful and useless"), ("3", "the table"), ("4", None)],
                               "id string, text string")
    got = {r["id"]: (r["sentiment_label"], r["sentiment_error"]) for r in LexiconScorer().score(df, "text").collect()}
    assert got == {"1": ("positive", None), "2": ("negative", None), "3": ("neutral", None), "4": (None, "no text to score")}


def test_batch_function_scorer_records_failures(spark):
    def by_length(texts: pd.Series) -> pd.Series:
        if texts.isna().all():
            raise ValueError("nothing to score")
        return texts.fillna("").map(lambda t: "positive" if len(t) > 5 else ("bogus" if t == "x" else "neutral"))

    # Short texts made up for the test.
    df = spark.createDataFrame([("1", "long enough"), ("2", "tiny"), ("3", "x")], "id string, text string").coalesce(1)
    got = {r["id"]: (r["sentiment_label"], r["sentiment_error"]) for r in BatchFunctionScorer(by_length).score(df, "text").collect()}
    assert got == {"1": ("positive", None), "2": ("neutral", None), "3": (None, "unknown label")}
    empty = spark.createDataFrame([("9", None)], "id string, text string")
    row = BatchFunctionScorer(by_length).score(empty, "text").first()
    assert row["sentiment_label"] is None and row["sentiment_error"].startswith("Error:")


def test_learned_scorer_beats_the_word_lists(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    labelled = labelled_emotions(read_table(spark, data_dir, "emotion_texts"), read_table(spark, data_dir, "emotion_names"))
    held_out = split_holdout(labelled).where("split = 'test'")

    def right(scorer):
        return scorer.score(held_out, "text").where(label_code(F.col("sentiment_label")) == F.col("sentiment")).count()

    most = held_out.groupBy("sentiment").count().agg(F.max("count")).first()[0]
    assert right(folder_scorer(spark, data_dir)) > max(most, right(LexiconScorer()))


def test_learned_scorer_reads_pairs_of_words(spark):
    # Texts made up for the test.
    texts = [("a good day", 2), ("good food here", 2), ("so good", 2), ("not good at all", 0), ("this is not good", 0), ("not the red one", 1), ("a day at sea", 1),
             ("the boat", 1), ("a red car", 1)]
    scorer = learn_word_weights(spark.createDataFrame(texts * 10, "text string, sentiment int"))
    asked = ["good", "it was not good", "GOOD food", "the sea", "", None]
    got = scorer.score(spark.createDataFrame([(t,) for t in asked], "text string"), "text").collect()
    assert [r["sentiment_label"] for r in got] == ["positive", "negative", "positive", "neutral", "neutral", None]
    assert [r["sentiment_error"] for r in got] == [None] * 5 + ["no text to score"]


def test_learned_scorer_searches_a_text_for_words_once(spark):
    scorer = WordWeightScorer([0.5, 0.0], [0.0, 0.5], (0.0, 0.0))
    label = str(spark.range(1).select(scorer.label(F.lit("a made-up text")).alias("label"))._jdf.queryExecution().analyzed())
    assert label.count("regexp_extract_all") == 1


def test_scorer_of_a_folder_without_labelled_texts(spark, tmp_path):
    assert folder_scorer(spark, str(tmp_path)) is DEFAULT_SCORER
