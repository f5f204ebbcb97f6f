"""Tables and models that later runs build on."""

from forumlake.operators import learning as ml
from forumlake.plans import learning, refine
from forumlake.plans.lake import Lake
from tests.compare import rows_of_spark


def test_stored_status_is_kept_current(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    lake = Lake.fresh(spark, "status-test")
    changed = refine.refresh_stored_status(spark, data_dir, lake)
    assert changed.count() > 0
    assert rows_of_spark(refine.stored_post_status(lake)) == rows_of_spark(refine.post_status(spark, data_dir))
    assert lake.stored("gold", "post_status").where("batch_id = 1").count() == changed.count()


def test_scoring_with_a_saved_model_fits_nothing(spark, data_root, tmp_path, monkeypatch):
    data_dir, path = f"{data_root}/sf0.001", str(tmp_path / "topics")
    predictions, _ = ml.train_topics(spark.read.parquet(f"{data_dir}/topic_texts.parquet"), path)
    wanted = ml.f1_scores(predictions).first()
    monkeypatch.setattr(ml, "train_topics", None)
    assert learning.multilabel_f1(spark, data_dir, path).first() == wanted
    posts = refine.post_status(spark, data_dir).count()
    assert learning.predict_topics(spark, data_dir, path).count() == posts
    assert learning.label_posts(spark, data_dir, model_path=path).count() == posts
