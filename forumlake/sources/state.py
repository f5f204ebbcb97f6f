"""A current-state table: one row per record id, newer crawls replacing older ones.

The state is stored bucketed by a hash of the id.  Merging a batch rewrites
only the buckets the batch touches: their stored rows and the batch's rows
are reduced with ``latest_version`` (which is order-free and idempotent), the
result is checkpointed to the shared folder, and the touched bucket
partitions are overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.operators.dedup import latest_version
from forumlake.session import shared_root
from forumlake.sources.tables import read_if_written

DEFAULT_BUCKETS = 64


def bucket_of(key, buckets: int):
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def merge_latest(
    batch: DataFrame, state_path: str, key: str = "id", order: str = "retrieved_on", buckets: int = DEFAULT_BUCKETS
) -> None:
    """Fold ``batch`` into the state table at ``state_path``."""
    spark = batch.sparkSession
    shared_root(spark)
    columns = batch.columns
    incoming = batch.where(F.col(key).isNotNull()).withColumn("bucket", bucket_of(F.col(key), buckets))
    stored = read_if_written(spark, state_path)
    if stored is None:
        merged = latest_version(incoming, key, order)
    else:
        # At most ``buckets`` values: a bounded list.
        touched = [r[0] for r in incoming.select("bucket").distinct().collect()]
        if not touched:
            return
        previous = stored.where(F.col("bucket").isin(touched)).select(*columns, "bucket")
        merged = latest_version(previous.unionByName(incoming), key, order)
    merged = merged.select(*columns, "bucket").checkpoint()
    (
        merged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("bucket")
        .parquet(state_path)
    )


def read_state(spark, state_path: str) -> DataFrame:
    return spark.read.parquet(state_path).drop("bucket")
