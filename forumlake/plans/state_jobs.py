"""Current-state tables: one row per record id, the newest crawl winning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forumlake.session import new_workspace
from forumlake.sources.state import merge_latest, read_state
from forumlake.sources.tables import read_comments, read_posts


def upsert_post_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every post row into an empty post state table and return the state."""
    path = f"{new_workspace(spark, 'post-state')}/posts"
    merge_latest(read_posts(spark, data_dir), path)
    return read_state(spark, path)


def upsert_comment_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every comment row into an empty comment state table and return the state."""
    path = f"{new_workspace(spark, 'comment-state')}/comments"
    merge_latest(read_comments(spark, data_dir), path)
    return read_state(spark, path)
