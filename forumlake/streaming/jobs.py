"""The streaming jobs of each layer."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from forumlake.functions.sentiment import DEFAULT_SCORER
from forumlake.operators import dimensions as dims
from forumlake.operators import facts, moderation
from forumlake.operators.dedup import first_delivery
from forumlake.operators.silver import silver_comments, silver_posts
from forumlake.plans.lake import Lake
from forumlake.sources.messages import decode_messages


#: Origin of the rows that posts and comments add together.
SHARED = "shared"
#: Flags of the signals that a post's status rests on.
SIGNAL_FLAGS = ["is_post", "late", "accDeleted", "postDeleted", "by_mod", "by_auto"]


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def start_bronze(messages: DataFrame, topic: str, table_path: str, checkpoint: str,
                 available_now: bool = True, interval: str = "5 seconds"):
    """Decode a topic's messages into typed rows appended to a bronze table (file sink)."""
    rows = decode_messages(messages, topic)
    writer = rows.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    return _trigger(writer, available_now, interval).start(table_path)


def start_batches(stream: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str,
                  available_now: bool = True, interval: str = "5 seconds"):
    """Call ``fn(batch, batch_id)`` on each micro-batch, with checkpointed progress."""
    writer = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def start_shared_dimensions(feeds: list[DataFrame], lake: Lake, checkpoint: str, available_now: bool = True, interval: str = "5 seconds"):
    """Extend the time and author dimensions from streams of bronze posts and comments.

    One query reads all feeds and remembers every key it has stored, so no key is stored twice, whichever feed names it
    first, and no batch has to read the stored dimensions.  Only keys that other jobs loaded are looked up.  For more
    keys than executors can hold in memory, set ``spark.sql.streaming.stateStore.providerClass`` to Spark's RocksDB store.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        new = batch.persist()
        try:
            times = new.where("dimension = 'time'").select(*dims.time_row(F.col("key").cast("long")))
            authors = new.where("dimension = 'author'").select(F.col("name").alias("author"), F.col("key").alias("author_key"))
            for table, rows, key in (("dim_time", times, "time_key"), ("dim_author", authors, "author_key")):
                stored = lake.stored("gold", table)
                loaded = None if stored is None else stored.where(F.col("origin") != SHARED)
                lake.write_batch("gold", table, dims.only_new(rows, loaded, key), batch_id, SHARED)
        finally:
            new.unpersist()

    return start_batches(dims.shared_keys(*feeds).dropDuplicates(["dimension", "key"]), write, checkpoint, available_now, interval)


def silver_writer(lake: Lake, kind: str) -> Callable[[DataFrame, int], None]:
    """Batch function appending a micro-batch's silver rows to the silver table."""
    enrich = silver_posts if kind == "posts" else silver_comments

    def write(batch: DataFrame, batch_id: int) -> None:
        lake.write_batch("silver", kind, enrich(batch), batch_id, origin="stream")

    return write


def post_gold_writer(lake: Lake, with_facts: bool = True, scorer=None) -> Callable[[DataFrame, int], None]:
    """Batch function for posts: extend the dimensions that only posts have, then append facts.

    Facts see the dimensions and moderation flags as stored when the batch
    runs; a post id already in the fact table adds nothing.
    """
    scorer = scorer or DEFAULT_SCORER

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = silver_posts(batch).persist()
        try:
            lake.extend("dim_subreddit", dims.dim_subreddit(rows), "subreddit_key", batch_id, "posts")
            lake.extend("dim_post_type", dims.dim_post_type(rows), "post_hint", batch_id, "posts")
            chosen = first_delivery(rows)
            lake.extend("dim_post", dims.dim_post(chosen, chosen=True), "post_key", batch_id, "posts")
            if with_facts:
                flags = _moderation_flags(lake)
                subreddits = lake.read("gold", "dim_subreddit")
                new_rows = facts.fact_posts(chosen, subreddits, flags, scorer)
                lake.append_new("fact_posts", new_rows, "post_key", batch_id, "posts")
        finally:
            rows.unpersist()

    return write


def comment_gold_writer(lake: Lake, with_facts: bool = True, scorer=None) -> Callable[[DataFrame, int], None]:
    """Batch function for comments: extend the comment dimension, record moderation flags, then append facts."""
    scorer = scorer or DEFAULT_SCORER

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = silver_comments(batch).persist()
        try:
            chosen = first_delivery(rows)
            lake.extend("dim_comment", dims.dim_comment(chosen, chosen=True), "comment_key", batch_id, "comments")
            lake.write_batch("gold", "moderation", moderation.moderated_posts(rows), batch_id, "comments")
            if with_facts:
                subreddits = _stored_or_empty(lake, "dim_subreddit", "subreddit_key string, subreddit string")
                post_keys = _stored_or_empty(lake, "dim_post", "post_key string")
                new_rows = facts.fact_comments(chosen, subreddits, post_keys.select("post_key"), scorer)
                lake.append_new("fact_comments", new_rows, "comment_key", batch_id, "comments")
        finally:
            rows.unpersist()

    return write


def _status_changes(key: tuple, rows: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The status of one post if it isn't the one last written, from all that is known of it by now."""
    first, by_mod, by_auto, written = state.get if state.exists else (None, False, False, None)
    first = None if first is None else tuple(first)
    for part in rows:
        for flags, retrieved_on in zip(part["flags"].tolist(), part["retrieved_on"].tolist(), strict=True):
            is_post, late, acc_deleted, post_deleted, mod, auto = (bool(flags >> i & 1) for i in range(len(SIGNAL_FLAGS)))
            by_mod, by_auto = by_mod or mod, by_auto or auto
            if is_post:
                delivery = (late, retrieved_on, acc_deleted, post_deleted)
                first = delivery if first is None else min(first, delivery)
    status = None if first is None else moderation.status_name(first[2], first[3], by_mod, by_auto)
    state.update((first, by_mod, by_auto, status))
    if status != written:
        yield pd.DataFrame({"post_key": [key[0]], "postStatus": [status]})


def start_post_status(posts: DataFrame, comments: DataFrame, lake: Lake, checkpoint: str,
                      available_now: bool = True, interval: str = "5 seconds"):
    """Keep the lake's post statuses current from streams of bronze posts and comments.

    The state holds a few flags per post and the status last written, so a batch stores changes only and reads
    nothing stored; a retried batch replaces its first attempt.  Of the comments, only moderators' take part.  For more
    posts than executors can hold in memory, set ``spark.sql.streaming.stateStore.providerClass`` to Spark's RocksDB store.
    """
    signals = moderation.status_signals(silver_posts(posts), silver_comments(comments))
    # Most posts have a row or two, so the time goes by columns: the flags travel as the bits of one.
    bits = [F.col(c).cast("int") * (1 << i) for i, c in enumerate(SIGNAL_FLAGS)]
    signals = signals.select("post_key", "retrieved_on", reduce(Column.__add__, bits).alias("flags"))
    changes = signals.groupBy("post_key").applyInPandasWithState(
        _status_changes, "post_key string, postStatus string",
        "first struct<late: boolean, retrieved_on: long, accDeleted: boolean, postDeleted: boolean>, by_mod boolean, by_auto boolean, written string",
        "update", GroupStateTimeout.NoTimeout,
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        lake.write_batch("gold", "post_status", batch, batch_id, "stream")

    writer = changes.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def _stored_or_empty(lake: Lake, table: str, schema: str) -> DataFrame:
    stored = lake.stored("gold", table)
    if stored is None:
        return lake.spark.createDataFrame([], schema)
    return stored


def _moderation_flags(lake: Lake) -> DataFrame:
    stored = lake.stored("gold", "moderation")
    if stored is None:
        return lake.spark.createDataFrame([], "post_key string, by_mod boolean, by_auto boolean")
    return stored.groupBy("post_key").agg(F.bool_or("by_mod").alias("by_mod"), F.bool_or("by_auto").alias("by_auto"))

