"""A lake that runs live: both topics stream at once through bronze, silver, dimensions and facts.

Each topic is decoded once into its bronze table, which the other queries tail.  No query waits for another: a comment
may be read before its post, and a moderator's comment long after it.  The facts are therefore kept as versions.
Streaming state holds the first delivery of each record and what its status rests on, and whenever a batch changes
that, the row's new version is appended.  ``fact_posts`` and ``fact_comments`` read the newest version of each row
and look up its post and subreddit among those known by then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forumlake.functions.flags import post_text
from forumlake.functions.sentiment import DEFAULT_SCORER
from forumlake.operators import facts, moderation
from forumlake.operators.silver import silver_comments, silver_posts
from forumlake.plans.lake import Lake
from forumlake.schemas import FIELDS_BY_KIND, TOPIC_BY_KIND, struct_of
from forumlake.streaming import jobs
from forumlake.streaming.sources import TopicSource

POST_MEASURES = ["created_utc", "author_fullname", "subreddit", "post_hint", "score", "num_comments", "total_awards_received",
                 "subreddit_subscribers", "accDeleted", "postDeleted", "sentiment_label"]
COMMENT_MEASURES = ["created_utc", "author_fullname", "subreddit", "link_clean", "score", "controversiality",
                    "total_awards_received", "sentiment_label"]


def start_live_lake(spark: SparkSession, source: TopicSource, lake: Lake, interval: str = "5 seconds", scorer=None) -> list[StreamingQuery]:
    """Start all queries of the lake, in the order in which data flow through them.

    Each has its own checkpoint in the lake, so starting them again after a stop goes on where they were.  State grows
    with the number of records; for more than executors can hold in memory, set
    ``spark.sql.streaming.stateStore.providerClass`` to Spark's RocksDB store.
    """
    scorer = scorer or DEFAULT_SCORER
    live = {"available_now": False, "interval": interval}

    def checkpoint(name: str) -> str:
        return f"{lake.root}/_checkpoints/{name}"

    queries = [
        jobs.start_bronze(source.stream(spark, topic), topic, lake.path("bronze", kind), checkpoint(f"bronze_{kind}"), **live)
        for kind, topic in TOPIC_BY_KIND.items()
    ]

    def tail(kind: str) -> DataFrame:
        return spark.readStream.schema(struct_of(FIELDS_BY_KIND[kind])).parquet(lake.path("bronze", kind))

    posts = scorer.score(silver_posts(tail("posts")).withColumn("_text", post_text(F.col("title"), F.col("selftext"))), "_text")
    comments = scorer.score(silver_comments(tail("comments")), "body")
    return [
        *queries,
        jobs.start_batches(tail("posts"), _layer_writer(lake, "posts"), checkpoint("posts"), **live),
        jobs.start_batches(tail("comments"), _layer_writer(lake, "comments"), checkpoint("comments"), **live),
        jobs.start_shared_dimensions([tail("posts"), tail("comments")], lake, checkpoint("shared_dimensions"), **live),
        _start_versions(moderation.status_evidence(posts, comments, POST_MEASURES), lake, "post_versions", checkpoint, interval),
        _start_versions(_first_comments(comments), lake, "comment_versions", checkpoint, interval),
    ]


def drain(queries: list[StreamingQuery]) -> None:
    """Stop the queries once all that has arrived by now is in every table."""
    try:
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()


def _layer_writer(lake: Lake, kind: str):
    """Batch function for a feed's silver rows and for the dimensions that only this feed has."""
    silver = jobs.silver_writer(lake, kind)
    gold = (jobs.post_gold_writer if kind == "posts" else jobs.comment_gold_writer)(lake, with_facts=False)

    def write(batch: DataFrame, batch_id: int) -> None:
        silver(batch, batch_id)
        gold(batch, batch_id)

    return write


def _first_comments(comments: DataFrame) -> DataFrame:
    delivery = F.struct(F.col("retrieved_on").isNull().alias("late"), "retrieved_on", *COMMENT_MEASURES)
    return comments.where("id is not null").groupBy(F.col("id").alias("comment_key")).agg(F.min(delivery).alias("first"))


def _start_versions(state: DataFrame, lake: Lake, table: str, checkpoint, interval: str) -> StreamingQuery:
    """Append the state of every key that a batch touches; a retried batch replaces its first attempt."""
    def write(batch: DataFrame, batch_id: int) -> None:
        lake.write_batch("gold", table, batch.where("first is not null"), batch_id, "stream")

    writer = state.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint(table))
    return writer.trigger(processingTime=interval).start()


def _newest(lake: Lake, table: str, key: str) -> DataFrame:
    stored = lake.stored("gold", table)
    state = F.struct(*(c for c in stored.columns if c not in ("origin", "batch_id", key)))
    newest = stored.groupBy(F.col(key).alias("id")).agg(F.max_by(state, "batch_id").alias("state"))
    return newest.select("id", "state.*").select("id", "first.*", *(f"`{c}`" for c in stored.columns if c in ("by_mod", "by_auto")))


def fact_posts(lake: Lake) -> DataFrame:
    """The post facts as they stand, with the columns of the batch job's table."""
    status = moderation.status(F.col("accDeleted"), F.col("postDeleted"), F.col("by_mod"), F.col("by_auto"))
    return facts.post_fact_rows(_newest(lake, "post_versions", "post_key").withColumn("postStatus", status), lake.read("gold", "dim_subreddit"))


def fact_comments(lake: Lake) -> DataFrame:
    """The comment facts as they stand, with the columns of the batch job's table."""
    return facts.comment_fact_rows(
        _newest(lake, "comment_versions", "comment_key"), lake.read("gold", "dim_subreddit"), lake.read("gold", "dim_post").select("post_key")
    )


def post_overview(lake: Lake) -> DataFrame:
    """Every post with its author, subreddit and status, and the number of comments that belong to it."""
    counts = fact_comments(lake).where("post_key is not null").groupBy("post_key").agg(F.count(F.lit(1)).alias("comments"))
    return fact_posts(lake).join(counts, "post_key", "left").select(
        "post_key", "author_key", "subreddit_key", "postStatus", F.coalesce("comments", F.lit(0)).alias("comments")
    )
