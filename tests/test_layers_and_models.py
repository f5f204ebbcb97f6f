"""Full refresh, published views, approximate reports and text models."""

from collections import Counter

from pyspark.sql import functions as F

from forumlake.operators import learning as ml
from forumlake.plans import layers, learning, reports
from forumlake.plans.lake import Lake
from forumlake.sources.tables import read_comments, read_posts
from tests.compare import duck


def test_refresh_twice_gives_the_same_counts(spark, data_root, tmp_path):
    data_dir = f"{data_root}/odd"
    lake = Lake(spark, str(tmp_path / "lake"), database_prefix="t_refresh_")
    posts, comments = read_posts(spark, data_dir), read_comments(spark, data_dir)
    first = dict(layers.refresh(lake, posts, comments).collect())
    second = dict(layers.refresh(lake, posts, comments).collect())
    assert first == second
    fact = lake.read("gold", "fact_posts")
    assert fact.count() == fact.select("post_key").distinct().count() == first["dim_post"]
    assert spark.table("t_refresh_gold.fact_posts").count() == first["fact_posts"]


def test_published_columns(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"), database_prefix="t_views_")
    layers.create_layers(lake)
    listing = {(r["view_name"], r["column_name"]): r for r in layers.publish_views(lake).collect()}
    assert listing[("dim_time_view", "time_key")]["bi_type"] == "TIMESTAMP"
    assert listing[("dim_time_view", "time_key")]["position"] == 1
    assert listing[("fact_posts_view", "score")]["bi_type"] == "BIGINT"
    assert listing[("dim_post_view", "matchPercent")]["bi_type"] == "DOUBLE"
    assert sum(1 for k in listing if k[0] == "dim_post_view") == 17
    assert spark.table("t_views_gold.fact_comments_view").columns[0] == "comment_key"


def test_approximations_within_stated_error(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    con = duck(data_dir)
    exact = dict(
        ((r[0], r[1]), r[2])
        for r in con.sql(
            "SELECT subreddit, CAST(make_timestamp(created_utc * 1000000) AS DATE), count(DISTINCT author_fullname) FROM "
            "(SELECT subreddit, created_utc, author_fullname FROM posts UNION ALL SELECT subreddit, created_utc, author_fullname FROM comments) "
            "WHERE subreddit IS NOT NULL AND created_utc IS NOT NULL AND author_fullname IS NOT NULL GROUP BY ALL"
        ).fetchall()
    )
    est = {(r[0], r[1]): r[2] for r in reports.approx_daily_authors(spark, data_dir).collect()}
    assert set(est) == set(exact)
    errors = [abs(est[k] - v) / v for k, v in exact.items()]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    q = reports.approx_score_quantiles(spark, data_dir).collect()
    scores = {}
    for r in con.sql(
        "SELECT subreddit, score FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY retrieved_on NULLS LAST) rn "
        "FROM comments WHERE id IS NOT NULL) WHERE rn = 1 AND subreddit IS NOT NULL AND score IS NOT NULL"
    ).fetchall():
        scores.setdefault(r[0], []).append(r[1])
    for r in q:
        vals = scores[r["subreddit"]]
        n = len(vals)
        assert r["n"] == n
        for qq, s in ((0.5, r["p50"]), (0.9, r["p90"])):
            assert sum(v < s for v in vals) <= qq * n + 0.01 * n
            assert sum(v <= s for v in vals) >= qq * n - 0.01 * n


def test_split_is_stable_under_repartitioning(spark, data_root):
    texts = spark.read.parquet(f"{data_root}/sf0.1/topic_texts.parquet")
    a = {r[0]: r[1] for r in ml.split_holdout(texts).select("text_id", "split").collect()}
    b = {r[0]: r[1] for r in ml.split_holdout(texts.repartition(13).orderBy(F.rand(1))).select("text_id", "split").collect()}
    assert a == b
    share = sum(v == "test" for v in a.values()) / len(a)
    assert abs(share - 0.2) <= (0.01 if len(a) >= 10000 else 0.05)


def test_sentiment_model_beats_majority(spark, data_root):
    scored = learning.train_sentiment(spark, f"{data_root}/sf0.01")
    rows = scored.collect()
    acc = sum(r["label"] == r["predicted"] for r in rows) / len(rows)
    majority = Counter(r["label"] for r in rows).most_common(1)[0][1] / len(rows)
    assert acc > majority
    for r in rows:
        assert abs(r["p_negative"] + r["p_neutral"] + r["p_positive"] - 1) < 1e-6


def test_topic_model_beats_most_frequent_topic_and_f1_matches_brute_force(spark, data_root):
    texts = spark.read.parquet(f"{data_root}/sf0.01/topic_texts.parquet")
    predictions, _ = ml.train_topics(texts, spark.sparkContext.getCheckpointDir() + "/topics-test")
    rows = predictions.collect()
    train = ml.split_holdout(texts).where(F.col("split") == "train").withColumn("target", ml.multi_hot(F.col("label")))
    counts = Counter(i for r in train.collect() for i, v in enumerate(r["target"]) if v)
    top = counts.most_common(1)[0][0]

    def micro(pred):
        tp = fp = fn = 0
        for r, p in zip(rows, pred):
            for i in range(19):
                t, h = r["target"][i] == 1, i in p
                tp += t and h
                fp += h and not t
                fn += t and not h
        return 2 * tp / (2 * tp + fp + fn) if (2 * tp + fp + fn) else 0.0

    model_f1 = micro([r["topics"] for r in rows])
    assert model_f1 > micro([[top]] * len(rows))
    assert abs(ml.f1_scores(predictions).first()["micro_f1"] - model_f1) < 1e-9
    for r in rows:
        assert r["topics"] == [i for i, p in enumerate(r["probs"]) if p >= 0.3]
