"""Reading the forum tables and writing the lake's partitioned tables.

Lake tables are Parquet folders partitioned by ``batch_id`` (and, for tables
two jobs share, by ``origin``).  A job writes each batch into its own leaf
partition with overwrite, so a retried batch replaces exactly its own output
and never duplicates rows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlake.schemas import COMMENT_COLUMNS, POST_COLUMNS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the given tables, by name, from a folder of ``<name>.parquet`` files."""
    return spark.read.parquet(table_path(data_dir, name))


def read_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze posts: the 26 post columns."""
    return read_table(spark, data_dir, "posts").select(*POST_COLUMNS)


def read_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze comments: the 20 comment columns."""
    return read_table(spark, data_dir, "comments").select(*COMMENT_COLUMNS)


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None before its first write; any other error is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def partition_path(root: str, batch_id: int, **parts: str) -> str:
    leaf = "/".join(f"{k}={v}" for k, v in parts.items())
    return f"{root}/{leaf + '/' if leaf else ''}batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int, **parts: str) -> None:
    """Write ``df`` as the batch's own partition, replacing an earlier attempt of it."""
    df.write.mode("overwrite").parquet(partition_path(root, batch_id, **parts))


def other_batches(stored: DataFrame, batch_id: int, origin: str | None = None) -> DataFrame:
    """Stored rows of every other batch (and all rows of other origins).

    Excluding only the batch being written keeps a retry from seeing its own first attempt, and
    an old batch that is repeated from storing again what later ones hold.
    """
    if "batch_id" not in stored.columns:
        return stored
    mine = F.col("batch_id") == F.lit(batch_id)
    if origin is not None and "origin" in stored.columns:
        mine = mine & (F.col("origin") == F.lit(origin))
    return stored.where(~mine)
