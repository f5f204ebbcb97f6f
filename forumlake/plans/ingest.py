"""Ingest jobs: raw dumps to staging, staging to topic messages, topics to bronze checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forumlake.session import new_workspace
from forumlake.sources import dumps, messages, staging
from forumlake.sources.tables import read_table


def trim_dump_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim post dump lines to the 26 post fields and write them as JSON lines."""
    return _trim(spark, data_dir, "posts")


def trim_dump_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim comment dump lines to the 20 comment fields and write them as JSON lines."""
    return _trim(spark, data_dir, "comments")


def _trim(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    folder = new_workspace(spark, f"trimmed-{kind}")
    trimmed = dumps.trim_dump(read_table(spark, data_dir, "dump_lines"), kind).checkpoint()
    dumps.write_json_lines(trimmed, f"{folder}/records")
    return trimmed


def scan_dump_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comment dump lines read with the declared comment schema."""
    return dumps.scan_dump(read_table(spark, data_dir, "dump_lines"), "comments")


def bulk_load_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load trimmed dump documents into a fresh staging table; documents loaded per collection."""
    root = f"{new_workspace(spark, 'staging')}/staged_docs"
    return dumps.bulk_load(read_table(spark, data_dir, "dump_lines"), root)


def resume_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    staged = read_table(spark, data_dir, "staged_docs")
    marks = read_table(spark, data_dir, "send_marks")
    return staging.resume_scan(staged, marks).select("coll", "oid", "doc")


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.encode_messages(read_table(spark, data_dir, "staged_docs"))


def merge_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.merge_timeline(read_table(spark, data_dir, "staged_docs"))


def replay_to_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """One replay run against a copy of the sender's progress marks.

    The given marks are copied into a fresh progress table, so the run sends
    what they leave unsent and records its own marks there.
    """
    root = new_workspace(spark, "replay")
    read_table(spark, data_dir, "send_marks").write.parquet(f"{root}/send_marks")
    staged = read_table(spark, data_dir, "staged_docs")
    return staging.replay_to_topics(staged, f"{root}/send_marks", f"{root}/topics")


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bad messages of the topic log, written to a quarantine table and returned."""
    folder = f"{new_workspace(spark, 'quarantine')}/bad_messages"
    bad = messages.quarantine(read_table(spark, data_dir, "topic_log"))
    bad.write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)
