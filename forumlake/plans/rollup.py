"""The stored daily figures of each subreddit, kept current batch by batch.

Two gold tables hold them.  ``daily_records`` keeps what each batch says about a record, reduced to the few
columns that count: its first delivery and, for posts, whether moderators commented on it.  ``daily_rollup`` holds the
figures, one partition per day.  A batch appends its records, finds the days whose records it changes, and
recomputes and rewrites only those.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlake.functions.timeparts import utc_date
from forumlake.operators import moderation, reports
from forumlake.operators.silver import silver_comments, silver_posts
from forumlake.plans.lake import Lake

RECORDS, ROLLUP = "daily_records", "daily_rollup"
KEY = ["kind", "id"]
#: Columns of a record's first delivery, in the order in which they tell apart deliveries of one retrieval time.
DELIVERY = ["author_fullname", "created_utc", "subreddit", "accDeleted", "isPostSpam", "postDeleted"]


def _deliveries(rows: DataFrame, kind: str) -> DataFrame:
    columns = [F.col(c) if c in rows.columns else F.lit(None).cast("boolean").alias(c) for c in DELIVERY]
    first = F.struct(F.col("retrieved_on").isNull().alias("late"), "retrieved_on", *columns)
    return rows.select(F.lit(kind).alias("kind"), "id", first.alias("first"))


def _reduced(rows: DataFrame) -> DataFrame:
    """One row per record.  Minima and ORs give the same result for any order, split and repetition of its rows."""
    return rows.where("id is not null").groupBy(*KEY).agg(
        F.min("first").alias("first"), F.bool_or("by_mod").alias("by_mod"), F.bool_or("by_auto").alias("by_auto"))


def _day(first: Column) -> Column:
    return F.when(first["subreddit"].isNotNull(), utc_date(first["created_utc"]))


def add_batch(lake: Lake, posts: DataFrame, comments: DataFrame, batch_id: int) -> None:
    """Merge a batch of bronze posts and comments into the stored figures.

    Batches may overlap and come in any order.  One that adds nothing new rewrites nothing; one that stopped
    midway is to be run again, under its own id, before the next.
    """
    told = silver_comments(comments)
    marks = moderation.moderated_posts(told).select(F.lit("post").alias("kind"), F.col("post_key").alias("id"), "by_mod", "by_auto")
    arrived = _deliveries(silver_posts(posts), "post").unionByName(_deliveries(told, "comment")).unionByName(marks, allowMissingColumns=True)
    lake.write_batch("gold", RECORDS, _reduced(arrived), batch_id)

    records = lake.stored("gold", RECORDS)
    mine = F.col("batch_id") == batch_id
    named = records.join(records.where(mine).select(*KEY), KEY, "left_semi")
    before = _reduced(named.where(~mine)).select(*KEY, F.struct("first", "by_mod", "by_auto").alias("before"))
    after = _reduced(named).select(*KEY, F.struct("first", "by_mod", "by_auto").alias("after"))
    changed = after.join(before, KEY, "left").where(~F.col("before").eqNullSafe(F.col("after")))
    both = F.array(_day(F.col("before.first")), _day(F.col("after.first")))
    days = changed.select(F.explode(both).alias("day")).where("day is not null").distinct().checkpoint()

    there = records.select(*KEY, _day(F.col("first")).alias("day")).join(days, "day", "left_semi")
    current = _reduced(records.join(there, KEY, "left_semi")).where("first is not null").select("*", "first.*").withColumn("day", _day(F.col("first")))
    current = current.join(days, "day", "left_semi")
    status = moderation.status(F.col("accDeleted"), F.col("postDeleted"), F.col("by_mod"), F.col("by_auto"))
    figures = reports.subreddit_daily_rollup(current.where("kind = 'post'").withColumn("postStatus", status), current.where("kind = 'comment'"))
    # A day that lost its last record keeps a row without a subreddit, which replaces its former figures.
    days.join(figures, "day", "left").repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(
        lake.path("gold", ROLLUP))


def stored_rollup(lake: Lake) -> DataFrame:
    """The figures of all days as stored."""
    rows = lake.stored("gold", ROLLUP).where("subreddit is not null")
    return rows.select("subreddit", F.col("day").cast("date").alias("day"), *(c for c in rows.columns if c not in ("subreddit", "day")))
