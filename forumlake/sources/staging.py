"""Staged documents: resuming, ordering and encoding them as topic messages.

Staged documents carry an ``oid`` whose order is load order.  The sender
keeps progress marks ``(source, last_id, cnt, timestamp)``; a source's newest
mark says which documents were already sent and how many messages it has
numbered so far.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlake.functions.json_fields import accept_repeated_keys, is_json_object
from forumlake.operators.sequence import number_rows
from forumlake.schemas import TOPIC_BY_KIND

SOURCES = list(TOPIC_BY_KIND)


def topic_of(coll: Column) -> Column:
    expr = F.lit(None).cast("string")
    for kind, topic in TOPIC_BY_KIND.items():
        expr = F.when(coll == F.lit(kind), F.lit(topic)).otherwise(expr)
    return expr


def of_sources(staged: DataFrame) -> DataFrame:
    return staged.where(F.col("coll").isin(*SOURCES))


def newest_marks(marks: DataFrame) -> DataFrame:
    """Each source's resume mark: greatest timestamp, then greatest cnt, then greatest last_id.

    At most one row per source, so the result is bounded by the source count.
    """
    pick = F.max(F.struct("timestamp", "cnt", "last_id"))
    return (
        marks.where(F.col("source").isin(*SOURCES))
        .groupBy("source")
        .agg(pick.alias("_m"))
        .select("source", F.col("_m.last_id").alias("last_id"), F.col("_m.cnt").alias("cnt"))
    )


def resume_scan(staged: DataFrame, marks: DataFrame) -> DataFrame:
    """Staged documents not yet sent: oid above the source's mark (all when it has none)."""
    newest = newest_marks(marks)
    # The mark table has at most one row per source: safe to broadcast.
    joined = of_sources(staged).join(F.broadcast(newest), F.col("coll") == F.col("source"), "left")
    unsent = joined.where(F.col("last_id").isNull() | (F.col("oid") > F.col("last_id")))
    return unsent.select("coll", "oid", "doc", F.coalesce(F.col("cnt"), F.lit(0)).alias("_sent_before"))


def doc_created_utc(doc: Column) -> Column:
    """The document's created_utc when it is a JSON integer, else null."""
    return F.when(is_json_object(doc), F.from_json(doc, "created_utc BIGINT")["created_utc"])


def merge_order(created: Column, coll: Column, oid: Column) -> list[Column]:
    """Send order: creation time (nulls last), posts before comments, then oid."""
    return [created.asc_nulls_last(), F.when(coll == F.lit("posts"), 0).otherwise(1).asc(), oid.asc()]


def encode_messages(staged: DataFrame) -> DataFrame:
    """Every staged post or comment as a message: topic, per-source 1-based key, JSON value."""
    docs = of_sources(staged)
    numbered = number_rows(docs, [F.col("oid").asc()], group="coll", seq_col="_n")
    return numbered.select(
        "oid", topic_of(F.col("coll")).alias("topic"), F.col("_n").cast("string").alias("key"), F.col("doc").alias("value")
    )


def merge_timeline(staged: DataFrame) -> DataFrame:
    """Staged posts and comments interleaved into one send order."""
    accept_repeated_keys(staged.sparkSession)
    docs = of_sources(staged).withColumn("created_utc", doc_created_utc(F.col("doc")))
    order = merge_order(F.col("created_utc"), F.col("coll"), F.col("oid"))
    numbered = number_rows(docs, order)
    return numbered.select("seq", "coll", "oid", "created_utc")


def replay_batch(staged: DataFrame, marks: DataFrame) -> DataFrame:
    """The messages one replay run sends: unsent documents in merge order, keys
    continuing each source's count.  Columns: seq, oid, coll, topic, key, value."""
    accept_repeated_keys(staged.sparkSession)
    unsent = resume_scan(staged, marks).withColumn("created_utc", doc_created_utc(F.col("doc")))
    order = merge_order(F.col("created_utc"), F.col("coll"), F.col("oid"))
    numbered = number_rows(unsent, order, seq_col="seq")
    per_source = number_rows(numbered, [F.col("seq").asc()], group="coll", seq_col="_k")
    return per_source.select(
        "seq", "oid", "coll", topic_of(F.col("coll")).alias("topic"),
        (F.col("_sent_before") + F.col("_k")).cast("string").alias("key"), F.col("doc").alias("value"),
    )


def replay_to_topics(staged: DataFrame, marks_path: str, topics_path: str, run_id: int | None = None) -> DataFrame:
    """Send the unsent documents and record progress.

    Messages are appended to the run's own partition of each topic folder,
    then one mark per source (last oid, running count, time) is appended to
    the marks table.  Runs are named by the messages sent before them, so one that
    stops before its marks are saved is repeated whole and overwritten by the next.
    """
    spark = staged.sparkSession
    marks = spark.read.parquet(marks_path)
    sent = newest_marks(marks).agg(F.sum("cnt")).first()[0] or 0
    run = run_id if run_id is not None else sent
    batch = replay_batch(staged, marks).checkpoint()
    batch.write.mode("overwrite").partitionBy("topic").parquet(f"{topics_path}/run={run}")
    now = time.time()
    progress = batch.groupBy(F.col("coll").alias("source")).agg(
        F.max("oid").alias("last_id"), F.max(F.col("key").cast("bigint")).alias("cnt")
    )
    progress.select("source", "last_id", "cnt", F.lit(now).alias("timestamp")).write.mode("append").parquet(marks_path)
    return batch.select("seq", "oid", "topic", "key", "value")
