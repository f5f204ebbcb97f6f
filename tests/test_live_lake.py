"""A lake fed by both topics at once ends like the batch jobs, whichever topic is ahead, also after a restart."""

import pytest
from pyspark.sql import functions as F

from forumlake.functions.sentiment import DEFAULT_SCORER
from forumlake.plans import refine
from forumlake.plans.lake import Lake
from forumlake.schemas import TOPIC_BY_KIND
from forumlake.sources.tables import read_table
from forumlake.streaming import jobs, live
from forumlake.streaming.sources import MESSAGE_LOG_SCHEMA, TopicSource
from tests.compare import rows_of_spark


def messages(spark, data_dir, kind):
    """Each row of a table as a message of its topic."""
    value = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    rows = read_table(spark, data_dir, kind).select(F.lit(TOPIC_BY_KIND[kind]).alias("topic"), value.alias("value"))
    return rows.select(*(F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in MESSAGE_LOG_SCHEMA))


def test_live_lake_equals_batch_jobs(spark, data_root, tmp_path):
    data_dir = f"{data_root}/odd"
    log = str(tmp_path / "log")
    posts, comments = messages(spark, data_dir, "posts"), messages(spark, data_dir, "comments")
    early, late = posts.randomSplit([0.3, 0.7], seed=2)
    lake = Lake(spark, str(tmp_path / "lake"))
    # Most comments come before their posts; in the second run some messages are sent again.
    for sent in ([comments.repartition(2), early.coalesce(1)], [late.repartition(2), comments.limit(300), early]):
        for part in sent:
            part.write.mode("append").parquet(log)
        live.drain(live.start_live_lake(spark, TopicSource(path=log, max_files_per_trigger=2), lake, interval="0 seconds"))
    for got, want, table in ((live.fact_posts(lake), refine.fact_posts, "posts"), (live.fact_comments(lake), refine.fact_comments, "comments")):
        # Which of several rows with one retrieval time counts as the first is open.
        tied = read_table(spark, data_dir, table).distinct().groupBy(F.col("id").alias("tied"), "retrieved_on").count().where("count > 1")
        got, want = (x.join(tied, F.col(f"{table[:-1]}_key") == F.col("tied"), "left_anti") for x in (got, want(spark, data_dir, DEFAULT_SCORER)))
        assert rows_of_spark(got) == rows_of_spark(want)
    for got, want in ((live.fact_posts(lake), refine.dim_post), (live.fact_comments(lake), refine.dim_comment)):
        assert rows_of_spark(got.select(got.columns[0])) == rows_of_spark(want(spark, data_dir).select(got.columns[0]))
    for table, key, want in (("dim_time", "time_key", refine.dim_time), ("dim_author", "author_key", refine.dim_author),
                             ("dim_subreddit", "subreddit_key", refine.dim_subreddit), ("dim_comment", "comment_key", refine.dim_comment)):
        assert rows_of_spark(lake.read("gold", table).select(key)) == rows_of_spark(want(spark, data_dir).select(key))
    sent = posts.count() + early.count()
    assert lake.stored("bronze", "posts").count() == lake.read("silver", "posts").count() == sent
    overview = live.post_overview(lake)
    linked = refine.fact_comments(spark, data_dir).where("post_key is not null").count()
    assert overview.count() == overview.select("post_key").distinct().count()
    assert overview.agg(F.sum("comments")).first()[0] == linked > 0


@pytest.mark.parametrize("loaded", [False, True])
def test_shared_dimensions_hold_each_key_once(spark, tmp_path, loaded):
    """Accounts and seconds that both feeds name, over two runs and beside rows that a batch job loaded."""
    rows = spark.range(40).select(F.col("id").alias("created_utc"), F.concat(F.lit("t2_"), "id").alias("author_fullname"), F.lit("x").alias("author"))
    lake = Lake(spark, str(tmp_path / "lake"))
    if loaded:
        lake.write_batch("gold", "dim_author", spark.createDataFrame([("x", "t2_3"), ("y", "old")], "author string, author_key string"), 0)
    for first in (0, 20):
        for feed in ("a", "b"):
            rows.where(F.col("created_utc").between(first, first + 25)).write.mode("append").parquet(str(tmp_path / feed))
        feeds = [spark.readStream.schema(rows.schema).option("maxFilesPerTrigger", 1).parquet(str(tmp_path / feed)) for feed in "ab"]
        jobs.start_shared_dimensions(feeds, lake, str(tmp_path / "checkpoint")).awaitTermination()
    authors = [r[0] for r in lake.read("gold", "dim_author").select("author_key").collect()]
    assert sorted(authors) == sorted([f"t2_{i}" for i in range(40)] + ["old"] * loaded)
    assert lake.read("gold", "dim_time").count() == lake.read("gold", "dim_time").distinct().count() == 40
