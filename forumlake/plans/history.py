"""The values of every post and comment over repeated crawls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumlake.plans.lake import Lake
from forumlake.sources.tables import other_batches, read_comments, read_posts

VERSIONS = "record_versions"
KEY = ["kind", "record_key"]
TRACKED = ["score", "num_comments", "edited"]


def add_crawl(lake: Lake, posts: DataFrame, comments: DataFrame, batch_id: int) -> None:
    """Store what a batch of bronze rows says about each record at each crawl, unless it is stored already.

    Batches may overlap and come in any order; one that is repeated stores nothing new.
    """
    known = [F.lit("post").alias("kind"), F.col("id").alias("record_key"), "retrieved_on", "score", "num_comments", "edited"]
    of_comments = [F.lit("comment").alias("kind"), *known[1:4], F.lit(None).cast("int").alias("num_comments"), "edited"]
    rows = _one_per_crawl(posts.select(*known).unionByName(comments.select(*of_comments)).where("record_key is not null"))
    stored = lake.stored("gold", VERSIONS)
    if stored is not None:
        old = other_batches(stored, batch_id, "batch").select(*(F.col(c).alias(f"_{c}") for c in rows.columns))
        same = [F.col(c) == F.col(f"_{c}") for c in KEY] + [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ("retrieved_on", *TRACKED)]
        rows = rows.join(old, same, "left_anti")
    lake.write_batch("gold", VERSIONS, rows, batch_id)


def _one_per_crawl(rows: DataFrame) -> DataFrame:
    """Of the rows of a record with one retrieval time, the greatest values."""
    return rows.groupBy(*KEY, "retrieved_on").agg(F.max(F.struct(*TRACKED)).alias("v")).select(*KEY, "retrieved_on", "v.*")


def record_history(lake: Lake) -> DataFrame:
    """One row per record and period in which its tracked values stayed the same; the current one has no ``valid_to``."""
    order = Window.partitionBy(*KEY).orderBy(F.asc_nulls_first("retrieved_on"))
    values = F.struct(*TRACKED)
    rows = _one_per_crawl(lake.read("gold", VERSIONS)).withColumn("before", F.lag(values).over(order))
    starts = rows.where(F.col("before").isNull() | ~F.col("before").eqNullSafe(values))
    return starts.select(*KEY, F.col("retrieved_on").alias("valid_from"), F.lead("retrieved_on").over(order).alias("valid_to"), *TRACKED)


def as_of(history: DataFrame, moment: int) -> DataFrame:
    """The values each record had at an epoch time; records crawled later only are left out."""
    return history.where((F.coalesce("valid_from", F.lit(moment)) <= moment) & (F.coalesce("valid_to", F.lit(moment + 1)) > moment))


def keep_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history of every record, after the folder's rows were merged into the stored versions."""
    lake = Lake.fresh(spark, "version-history")
    add_crawl(lake, read_posts(spark, data_dir), read_comments(spark, data_dir), 0)
    return record_history(lake)
