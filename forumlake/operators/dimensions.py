"""Gold dimensions.

Each builder returns one row per natural key.  Given the stored dimension as
``existing``, it returns only the rows whose key is not stored yet, so a
dimension grows by appends.  The anti-join reads only the stored key column;
growing dimensions (time, author, post, comment) are never forced into a
broadcast, adaptive execution decides from their measured size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlake.functions import timeparts
from forumlake.functions.sentiment import LABEL_CODES
from forumlake.operators.dedup import first_delivery

UNKNOWN_HINT = "UNKNOWN"

DIM_POST_COLUMNS = [
    "post_key", "title", "body", "permalink", "url", "domain", "edited", "locked", "spoiler", "over_18",
    "stickied", "is_original_content", "link_flair_text", "accDeleted", "isPostSpam", "matchPercent",
    "postDeleted",
]
DIM_COMMENT_COLUMNS = [
    "comment_key", "body", "permalink", "edited", "is_submitter", "controversiality", "parent_clean",
    "link_clean", "deleted_by_mod", "deleted_by_auto",
]


def only_new(rows: DataFrame, existing: DataFrame | None, key: str) -> DataFrame:
    """Rows whose ``key`` is absent from the stored dimension."""
    if existing is None:
        return rows
    return rows.join(existing.select(key), on=key, how="left_anti")


def time_row(seconds: Column) -> list[Column]:
    return [
        timeparts.epoch_to_time(seconds).alias("time_key"),
        F.year(timeparts.utc_date(seconds)).alias("year"),
        F.month(timeparts.utc_date(seconds)).alias("month"),
        F.dayofmonth(timeparts.utc_date(seconds)).alias("day"),
        timeparts.utc_hour(seconds).alias("hour"),
        timeparts.utc_minute(seconds).alias("minute"),
        timeparts.utc_second(seconds).alias("second"),
        timeparts.utc_day_of_week(seconds).alias("day_of_week"),
    ]


def dim_time(*sources: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Every distinct created second of the given post and comment rows."""
    seconds = None
    for src in sources:
        part = src.select("created_utc")
        seconds = part if seconds is None else seconds.unionByName(part)
    distinct = seconds.where(F.col("created_utc").isNotNull()).distinct()
    return only_new(distinct.select(*time_row(F.col("created_utc"))), existing, "time_key")


def dim_author(*sources: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """One row per account fullname; its name is the one on its earliest row
    (smallest created_utc, nulls last; ties to the smallest name, nulls last)."""
    rows = None
    for src in sources:
        part = src.select("author_fullname", "author", "created_utc")
        rows = part if rows is None else rows.unionByName(part)
    pick = F.min(
        F.struct(
            F.col("created_utc").isNull(), F.col("created_utc"), F.col("author").isNull(), F.col("author").alias("author")
        )
    )
    dim = (
        rows.where(F.col("author_fullname").isNotNull())
        .groupBy("author_fullname")
        .agg(pick.alias("_pick"))
        .select(F.col("_pick.author").alias("author"), F.col("author_fullname").alias("author_key"))
    )
    return only_new(dim, existing, "author_key")


def shared_keys(*sources: DataFrame) -> DataFrame:
    """``(dimension, key, name)`` of the dimensions that posts and comments share: each row's second and its account.

    Keys repeat as often as rows name them.  The sources may be streams.
    """
    nothing = F.lit(None).cast("string")
    both = F.array(
        F.struct(F.lit("time").alias("dimension"), F.col("created_utc").cast("string").alias("key"), nothing.alias("name")),
        F.struct(F.lit("author").alias("dimension"), F.col("author_fullname").alias("key"), F.col("author").alias("name")),
    )
    return reduce(DataFrame.unionByName, [rows.select(F.inline(both)) for rows in sources]).where("key is not null")


def dim_subreddit(posts: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """One row per subreddit id seen on posts, described by its earliest post."""
    pick = F.min(
        F.struct(
            F.col("created_utc").isNull(), F.col("created_utc"),
            F.col("subreddit").isNull(), F.col("subreddit").alias("subreddit"),
            F.col("subreddit_type").isNull(), F.col("subreddit_type").alias("subreddit_type"),
            F.col("subreddit_name_prefixed").isNull(),
            F.col("subreddit_name_prefixed").alias("subreddit_name_prefixed"),
        )
    )
    dim = (
        posts.where(F.col("subreddit_id").isNotNull())
        .groupBy("subreddit_id")
        .agg(pick.alias("_pick"))
        .select(
            F.col("subreddit_id").alias("subreddit_key"),
            F.col("_pick.subreddit").alias("subreddit"),
            F.col("_pick.subreddit_name_prefixed").alias("subreddit_name_prefixed"),
            F.col("_pick.subreddit_type").alias("subreddit_type"),
        )
    )
    return only_new(dim, existing, "subreddit_key")


def hint_or_unknown(hint: Column) -> Column:
    return F.coalesce(hint, F.lit(UNKNOWN_HINT))


def post_type_key(hint: Column) -> Column:
    """Stable surrogate key of a post hint (null read as UNKNOWN): a hash of the
    hint text, so every run, batch and data size agrees without a lookup."""
    return F.md5(hint_or_unknown(hint))


def dim_post_type(posts: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    hints = posts.select(hint_or_unknown(F.col("post_hint")).alias("post_hint")).distinct()
    dim = hints.select("post_hint", post_type_key(F.col("post_hint")).alias("postType_key"))
    return only_new(dim, existing, "post_hint")


def dim_sentiment(spark: SparkSession) -> DataFrame:
    """The three sentiment labels and their fixed keys."""
    rows = [(label, code) for label, code in LABEL_CODES.items()]
    return spark.createDataFrame(rows, "sentiment_label string, sentiment_key bigint")


def dim_post(silver_posts: DataFrame, existing: DataFrame | None = None, chosen: bool = False) -> DataFrame:
    """One descriptive row per post id, from its first delivery.

    Pass ``chosen=True`` when ``silver_posts`` already holds one row per id.
    """
    rows = silver_posts if chosen else first_delivery(silver_posts)
    dim = rows.select(
        F.col("id").alias("post_key"), "title", F.col("selftext").alias("body"), "permalink", "url", "domain",
        "edited", "locked", "spoiler", "over_18", "stickied", "is_original_content", "link_flair_text",
        "accDeleted", "isPostSpam", "matchPercent", "postDeleted",
    )
    return only_new(dim, existing, "post_key")


def dim_comment(silver_comments: DataFrame, existing: DataFrame | None = None, chosen: bool = False) -> DataFrame:
    """One descriptive row per comment id, from its first delivery."""
    rows = silver_comments if chosen else first_delivery(silver_comments)
    dim = rows.select(
        F.col("id").alias("comment_key"), "body", "permalink", "edited", "is_submitter", "controversiality",
        "parent_clean", "link_clean", "deleted_by_mod", "deleted_by_auto",
    )
    return only_new(dim, existing, "comment_key")
