"""Alerts for hours in which a subreddit is far busier than in the week before.

Posts and comments are read as streams.  Each batch stores the first delivery of its records, reduced to where and
when they were written, and then judges the subreddits it touches anew.  The alerts of a subreddit are those of the
newest batch that judged it, so late rows add, correct and withdraw alerts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forumlake.plans.lake import Lake
from forumlake.streaming.jobs import start_batches

HOURS_BEFORE = 168
RECORDS, ALERTS = "activity_records", "activity_alerts"
KEY = ["kind", "id"]


def activity_spikes(records: DataFrame, least: int = 5, deviations: float = 3.0) -> DataFrame:
    """``(subreddit, hour, activity, usual, deviation)`` of hours with at least ``least`` of the
    ``records(subreddit, created_utc)`` and more than ``deviations`` standard deviations above the mean of the 168 hours before.

    Hours without records count as 0.  A subreddit's first 168 hours are not judged.
    """
    hour = F.floor(F.col("created_utc") / 3600).alias("hour")
    hourly = records.where("subreddit is not null and created_utc is not null").groupBy("subreddit", hour).agg(F.count(F.lit(1)).alias("activity"))
    own = Window.partitionBy("subreddit").orderBy("hour")
    before = own.rangeBetween(-HOURS_BEFORE, -1)
    total, squares = (F.coalesce(F.sum(x).over(before), F.lit(0)) for x in (F.col("activity"), F.col("activity") * F.col("activity")))
    judged = hourly.select("*", total.alias("total"), squares.alias("squares"), F.min("hour").over(own).alias("first"))
    usual = F.col("total") / HOURS_BEFORE
    # The variance from whole numbers, so that it is exactly 0 for even activity.
    deviation = F.sqrt((HOURS_BEFORE * F.col("squares") - F.col("total") * F.col("total")).cast("double")) / HOURS_BEFORE
    busy = (F.col("activity") >= least) & (F.col("activity") > usual + deviations * deviation) & (F.col("hour") >= F.col("first") + HOURS_BEFORE)
    return judged.where(busy).select("subreddit", F.timestamp_seconds(F.col("hour") * 3600).alias("hour"), "activity", usual.alias("usual"), deviation.alias("deviation"))


def _places(rows: DataFrame) -> DataFrame:
    """Where and when the first delivery of each record says it was written."""
    return rows.where("id is not null").groupBy(*KEY).agg(F.min("first").alias("first"))


def judge_batch(lake: Lake, rows: DataFrame, batch_id: int, **limits: float) -> None:
    """Store ``rows(kind, id, retrieved_on, subreddit, created_utc)`` and judge the subreddits they touch; repeating a batch changes nothing."""
    first = F.struct(F.col("retrieved_on").isNull().alias("late"), "retrieved_on", "created_utc", "subreddit").alias("first")
    lake.write_batch("gold", RECORDS, _places(rows.select(*KEY, first)), batch_id, "stream")
    stored = lake.stored("gold", RECORDS)
    # A record may have moved here from the subreddit that an earlier batch named.
    named = stored.join(stored.where(F.col("batch_id") == batch_id).select(*KEY), KEY, "left_semi")
    touched = named.select("first.subreddit").where("subreddit is not null").distinct().checkpoint()
    there = stored.select(*KEY, "first.subreddit").join(touched, "subreddit", "left_semi").select(*KEY).distinct()
    records = _places(stored.join(there, KEY, "left_semi")).select("first.*").join(touched, "subreddit", "left_semi")
    # A subreddit without alerts keeps a row without an hour, which withdraws its former ones.
    lake.write_batch("gold", ALERTS, touched.join(activity_spikes(records, **limits), "subreddit", "left"), batch_id, "stream")


def standing_alerts(lake: Lake) -> DataFrame:
    stored = lake.stored("gold", ALERTS)
    newest = stored.groupBy("subreddit").agg(F.max("batch_id").alias("batch_id"))
    return stored.join(newest, ["subreddit", "batch_id"]).where("hour is not null").select("subreddit", "hour", "activity", "usual", "deviation")


def start_activity_alerts(posts: DataFrame, comments: DataFrame, lake: Lake, checkpoint: str, available_now: bool = True,
                          interval: str = "5 seconds", **limits: float) -> StreamingQuery:
    """Keep the lake's alerts current from streams of bronze posts and comments."""
    columns = ["id", "retrieved_on", "subreddit", "created_utc"]
    both = posts.select(F.lit("post").alias("kind"), *columns).unionByName(comments.select(F.lit("comment").alias("kind"), *columns))
    return start_batches(both, lambda batch, batch_id: judge_batch(lake, batch, batch_id, **limits), checkpoint, available_now, interval)
