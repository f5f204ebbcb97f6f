"""A new sentiment model replaces the lake's scorer only if it is better, and labels follow the winner."""

from pyspark.sql import functions as F

from forumlake.functions.sentiment import WordWeightScorer, code_label
from forumlake.operators import learning as ml
from forumlake.plans import layers, relabel
from forumlake.plans.lake import Lake
from forumlake.plans.scoring import labelled_emotions
from forumlake.sources.tables import read_comments, read_posts, read_table
from tests.compare import rows_of_spark


def labels(lake):
    return {t: rows_of_spark(lake.read("gold", t).select("id", code_label(F.col("sentiment_key")))) for t in ("fact_posts", "fact_comments")}


def test_the_better_scorer_labels_the_facts(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.001"
    labelled = labelled_emotions(read_table(spark, f"{data_root}/sf0.01", "emotion_texts"), read_table(spark, f"{data_root}/sf0.01", "emotion_names"))
    lake = Lake(spark, str(tmp_path / "lake"), database_prefix="t_relabel_")
    weak = WordWeightScorer([0.0] * 8, [0.0] * 8, (1.0, 0.0))  # calls every text negative
    layers.refresh(lake, read_posts(spark, data_dir), read_comments(spark, data_dir), scorer=weak)
    relabel.keep_scorer(lake, weak)
    others = {t: rows_of_spark(lake.read("gold", t).drop("sentiment_key")) for t in ("fact_posts", "fact_comments")}

    contest = relabel.promote(lake, labelled)
    assert contest.new_accuracy > contest.current_accuracy
    changes = contest.changes.collect()
    assert {r["old_label"] for r in changes} <= {"negative", None} and len({r["new_label"] for r in changes}) > 1
    for kind in ("post", "comment"):
        assert sum(r["n"] for r in changes if r["kind"] == kind) == lake.read("gold", f"fact_{kind}s").count()
    assert {t: rows_of_spark(lake.read("gold", t).drop("sentiment_key")) for t in others} == others

    # The same model can't beat itself: nothing changes, and a scorer learned from words survives being stored.
    now = labels(lake)
    again = relabel.promote(lake, labelled)
    assert again.new_accuracy == again.current_accuracy and again.changes.where("not old_label <=> new_label").count() == 0
    assert labels(lake) == now
    words = ml.learn_word_weights(labelled)
    relabel.keep_scorer(lake, words)
    texts = labelled.select("text_id", "text")
    assert rows_of_spark(relabel.current_scorer(lake).score(texts, "text")) == rows_of_spark(words.score(texts, "text"))
