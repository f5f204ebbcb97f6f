"""Version history from any batches, and the mood beneath topics."""

from collections import Counter
from datetime import date, timedelta

from pyspark.sql import functions as F

from forumlake.functions.sentiment import DEFAULT_SCORER
from forumlake.operators.trends import topic_mood
from forumlake.plans import history
from forumlake.plans.lake import Lake
from forumlake.sources.tables import read_comments, read_posts
from tests.compare import rows_of_spark


def test_history_is_the_same_for_any_batches(spark, data_root, tmp_path):
    data_dir = f"{data_root}/odd"
    lake = Lake(spark, str(tmp_path))
    for batch_id, part in enumerate([2, 0, 1, 0]):
        posts, comments = (rows.where(F.pmod(F.xxhash64(*rows.columns), F.lit(3)) == part) for rows in (read_posts(spark, data_dir), read_comments(spark, data_dir)))
        history.add_crawl(lake, posts, comments, batch_id)
    assert lake.stored("gold", history.VERSIONS).where("batch_id = 3").count() == 0
    got = history.record_history(lake)
    assert rows_of_spark(got) == rows_of_spark(history.keep_version_history(spark, data_dir))
    now = history.as_of(got, 2_000_000_000)
    assert now.count() == now.select("kind", "record_key").distinct().count() == got.where("valid_to is null").count()
    moment = got.where("valid_to is not null and valid_from is not null").agg(F.min("valid_to")).first()[0]
    old = {(r["kind"], r["record_key"]): r["valid_from"] for r in history.as_of(got, moment - 1).collect()}
    assert all(start is None or start < moment for start in old.values()) and len(old) < now.count()


def test_topic_mood_counts_every_comment(spark):
    # Posts and comments made up for the test; 1704067200 is Monday 2024-01-01.
    week = 7 * 86400
    start = 1_704_067_200
    posts = [("a", start, ["music", "news"]), ("b", start + week, ["music"]), ("c", None, ["news"]), ("d", start, [])]
    comments = [("a", start + 5, "I love this"), ("a", start + week, "awful"), ("a", start + week, None), ("c", start, "the sea"), ("d", start, "great"), ("x", start, "bad"), ("b", None, "good")]
    scored = DEFAULT_SCORER.score(spark.createDataFrame(comments, "post_key string, created_utc long, body string"), "body")
    rows = topic_mood(spark.createDataFrame(posts, "post_key string, created_utc long, topics array<string>"), scored).collect()
    first, second = date(2024, 1, 1), date(2024, 1, 1) + timedelta(7)
    want = {("music", first): (1, 1, 0, 0, 1, 0), ("music", second): (1, 2, 1, 0, 0, 1), ("news", first): (1, 2, 0, 1, 1, 0), ("news", second): (0, 2, 1, 0, 0, 1)}
    assert {(r["topic"], r["week"]): tuple(r)[2:] for r in rows} == want and max(Counter(r[:2] for r in rows).values()) == 1
