"""Streaming jobs run over a folder of forum tables until all input is processed.

Each job gets a fresh lake, reads its input table as a stream (an append-only
Parquet table; a Kafka topic on a cluster), runs with an ``availableNow``
trigger and returns the table it maintains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlake.functions.timeparts import utc_text
from forumlake.operators.moderation import newest_status
from forumlake.operators.silver import silver_comments as enrich_comments
from forumlake.plans.lake import Lake
from forumlake.plans.scoring import folder_scorer
from forumlake.schemas import COMMENT_SCHEMA, COMMENT_TOPIC, POST_SCHEMA, POST_TOPIC
from forumlake.sources.tables import read_comments, table_path
from forumlake.streaming import alerts, jobs
from forumlake.streaming.sources import TopicSource, table_stream


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _bronze(spark: SparkSession, data_dir: str, topic: str, name: str, source: TopicSource | None) -> DataFrame:
    lake = Lake.fresh(spark, name)
    source = source or TopicSource(path=table_path(data_dir, "topic_log"))
    target = lake.path("bronze", name)
    _run(jobs.start_bronze(source.stream(spark, topic), topic, target, f"{lake.root}/_checkpoints/{name}"))
    return spark.read.parquet(target)


def stream_bronze_posts(spark: SparkSession, data_dir: str, source: TopicSource | None = None) -> DataFrame:
    """Post topic to the bronze post table, one typed row per message.

    ``source`` names a live topic and its cap of messages per trigger; by default the folder's message log is read.
    """
    return _bronze(spark, data_dir, POST_TOPIC, "posts", source)


def stream_bronze_comments(spark: SparkSession, data_dir: str, source: TopicSource | None = None) -> DataFrame:
    """Comment topic to the bronze comment table, one typed row per message."""
    return _bronze(spark, data_dir, COMMENT_TOPIC, "comments", source)


def _posts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_stream(spark, table_path(data_dir, "posts"), POST_SCHEMA)


def _comments_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_stream(spark, table_path(data_dir, "comments"), COMMENT_SCHEMA)


def stream_silver_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze posts, tailed as a stream, appended to the silver post table."""
    lake = Lake.fresh(spark, "stream-silver-posts")
    _run(jobs.start_batches(_posts_stream(spark, data_dir), jobs.silver_writer(lake, "posts"),
                            f"{lake.root}/_checkpoints/silver_posts"))
    return lake.read("silver", "posts")


def stream_silver_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze comments, tailed as a stream, appended to the silver comment table."""
    lake = Lake.fresh(spark, "stream-silver-comments")
    _run(jobs.start_batches(_comments_stream(spark, data_dir), jobs.silver_writer(lake, "comments"),
                            f"{lake.root}/_checkpoints/silver_comments"))
    return lake.read("silver", "comments")


def run_shared_dimensions(lake: Lake, *feeds: DataFrame) -> None:
    _run(jobs.start_shared_dimensions(list(feeds), lake, f"{lake.root}/_checkpoints/shared_dimensions"))


def run_post_gold(spark: SparkSession, data_dir: str, lake: Lake, with_facts: bool = True) -> None:
    _run(jobs.start_batches(_posts_stream(spark, data_dir), jobs.post_gold_writer(lake, with_facts, with_facts and folder_scorer(spark, data_dir)),
                            f"{lake.root}/_checkpoints/gold_posts"))


def run_comment_gold(spark: SparkSession, data_dir: str, lake: Lake, with_facts: bool = True) -> None:
    _run(jobs.start_batches(_comments_stream(spark, data_dir), jobs.comment_gold_writer(lake, with_facts, with_facts and folder_scorer(spark, data_dir)),
                            f"{lake.root}/_checkpoints/gold_comments"))


def _keys(lake: Lake, table: str, dimension: str, key_expr) -> DataFrame:
    return lake.stored("gold", table).select(F.lit(dimension).alias("dimension"), key_expr.alias("natural_key"))


def _time_text():
    return utc_text(F.unix_seconds(F.col("time_key")))


def stream_post_dims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the five post dimensions from a post stream; the keys stored from posts."""
    lake = Lake.fresh(spark, "stream-post-dims")
    run_shared_dimensions(lake, _posts_stream(spark, data_dir))
    run_post_gold(spark, data_dir, lake, with_facts=False)
    parts = [
        _keys(lake, "dim_time", "time", _time_text()),
        _keys(lake, "dim_author", "author", F.col("author_key")),
        _keys(lake, "dim_subreddit", "subreddit", F.col("subreddit_key")),
        _keys(lake, "dim_post_type", "post_type", F.col("post_hint")),
        _keys(lake, "dim_post", "post", F.col("post_key")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stream_comment_dims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend time, author and comment dimensions from a comment stream, while posts
    extend the shared ones too; the keys comments contribute."""
    lake = Lake.fresh(spark, "stream-comment-dims")
    run_shared_dimensions(lake, _posts_stream(spark, data_dir), _comments_stream(spark, data_dir))
    run_comment_gold(spark, data_dir, lake, with_facts=False)
    comments = enrich_comments(read_comments(spark, data_dir))
    wanted = [
        ("time", "dim_time", _time_text(),
         comments.where(F.col("created_utc").isNotNull()).select(utc_text(F.col("created_utc")).alias("k"))),
        ("author", "dim_author", F.col("author_key"), comments.select(F.col("author_fullname").alias("k"))),
        ("comment", "dim_comment", F.col("comment_key"), comments.select(F.col("id").alias("k"))),
    ]
    out = None
    for dimension, table, key_expr, contributed in wanted:
        stored = _keys(lake, table, dimension, key_expr)
        part = stored.join(contributed.where(F.col("k").isNotNull()).distinct(), F.col("natural_key") == F.col("k"), "left_semi")
        out = part if out is None else out.unionByName(part)
    return out


def stream_fact_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post facts appended micro-batch by micro-batch (after the comment stream
    has stored its moderation flags)."""
    lake = Lake.fresh(spark, "stream-fact-posts")
    run_comment_gold(spark, data_dir, lake, with_facts=False)
    run_post_gold(spark, data_dir, lake, with_facts=True)
    return lake.read("gold", "fact_posts")


def stream_fact_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comment facts appended micro-batch by micro-batch (after the post stream
    has stored posts and subreddits)."""
    lake = Lake.fresh(spark, "stream-fact-comments")
    run_post_gold(spark, data_dir, lake, with_facts=False)
    run_comment_gold(spark, data_dir, lake, with_facts=True)
    return lake.read("gold", "fact_comments")


def maintain_post_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """The status of every post, kept current while posts and comments stream in, whichever comes first."""
    lake = Lake.fresh(spark, "live-post-status")
    _run(jobs.start_post_status(_posts_stream(spark, data_dir), _comments_stream(spark, data_dir), lake,
                                f"{lake.root}/_checkpoints/post_status"))
    return newest_status(lake.stored("gold", "post_status"))


def alert_activity_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hours in which a subreddit was far busier than in its week before, as they stand after both streams."""
    lake = Lake.fresh(spark, "activity-alerts")
    _run(alerts.start_activity_alerts(_posts_stream(spark, data_dir), _comments_stream(spark, data_dir), lake, f"{lake.root}/_checkpoints/alerts"))
    return alerts.standing_alerts(lake)
