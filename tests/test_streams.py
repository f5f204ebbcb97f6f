"""Streaming jobs end with the same tables as the batch jobs over the same input,
whatever the micro-batch boundaries, and a restart or a retried batch adds nothing."""

import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from forumlake.plans import refine, streams
from forumlake.plans.lake import Lake
from forumlake.schemas import POST_SCHEMA
from forumlake.streaming import jobs
from forumlake.streaming.sources import table_stream
from tests.compare import rows_of_spark


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


def test_silver_stream_equals_batch(spark, data_dir):
    assert rows_of_spark(streams.stream_silver_posts(spark, data_dir)) == rows_of_spark(refine.silver_posts(spark, data_dir))
    assert rows_of_spark(streams.stream_silver_comments(spark, data_dir)) == rows_of_spark(
        refine.silver_comments(spark, data_dir)
    )


def _without(df, *cols):
    return df.drop(*cols)


def test_fact_streams_equal_batch_facts(spark, data_dir):
    batch = _without(refine.fact_posts(spark, data_dir), "id")
    stream = _without(streams.stream_fact_posts(spark, data_dir), "id")
    assert rows_of_spark(stream) == rows_of_spark(batch)
    batch = _without(refine.fact_comments(spark, data_dir), "id")
    stream = _without(streams.stream_fact_comments(spark, data_dir), "id")
    assert rows_of_spark(stream) == rows_of_spark(batch)


def test_post_dims_stream_keys_equal_batch_keys(spark, data_dir):
    got = streams.stream_post_dims(spark, data_dir)
    posts = {r[0] for r in got.where(F.col("dimension") == "post").select("natural_key").collect()}
    want = {r[0] for r in refine.dim_post(spark, data_dir).select("post_key").collect()}
    assert posts == want
    assert got.count() == got.distinct().count()


def test_micro_batches_and_restart_change_nothing(spark, data_dir, tmp_path):
    """Posts split into several files, processed one file per trigger, in two runs."""
    posts = spark.read.parquet(f"{data_dir}/posts.parquet")
    landing = tmp_path / "landing"
    posts.repartition(4).write.parquet(str(landing / "a"))
    files = sorted(Path(landing / "a").glob("*.parquet"))
    feed = tmp_path / "feed"
    feed.mkdir()
    lake = Lake(spark, str(tmp_path / "lake"))
    checkpoint = str(tmp_path / "ckpt")

    def run():
        stream = table_stream(spark, str(feed), POST_SCHEMA, max_files_per_trigger=1)
        query = jobs.start_batches(stream, jobs.post_gold_writer(lake), checkpoint)
        query.awaitTermination()

    for f in files[:2]:
        shutil.copy(f, feed / f.name)
    run()
    for f in files[2:]:
        shutil.copy(f, feed / f.name)
    run()
    # Deliver every post again, twice under the same batch id (a retried batch).
    writer = jobs.post_gold_writer(lake)
    writer(posts, 1000)
    writer(posts, 1000)
    dim = lake.read("gold", "dim_post")
    assert dim.count() == dim.select("post_key").distinct().count()
    want = {r[0] for r in refine.dim_post(spark, data_dir).select("post_key").collect()}
    assert {r[0] for r in dim.select("post_key").collect()} == want
    fact = lake.read("gold", "fact_posts")
    assert fact.count() == len(want)
