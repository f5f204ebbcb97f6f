"""Dense 1-based sequence numbers over a total order, without a single-task window.

A global ``row_number()`` moves every row into one task.  Instead the rows
are range-partitioned on the order and sorted within partitions; each row
gets its position inside its partition, and a small table of per-partition
counts (one row per partition and group) turns positions into global
numbers.  The tagged rows are checkpointed to the shared folder before
counting, so the numbers stay consistent even if a task is re-run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumlake.session import shared_root


def number_rows(
    df: DataFrame,
    order: list[Column],
    group: str | None = None,
    seq_col: str = "seq",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``seq_col``: the row's 1-based position in ``order``, counted per value
    of ``group`` (a column with few distinct values) or over all rows.

    ``order`` must be a total order (end it with a unique column).
    """
    spark = df.sparkSession
    shared_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    group_col = F.col(group) if group else F.lit(0)
    keys = ([F.col(group).asc_nulls_last()] if group else []) + order
    tagged = (
        df.withColumn("_grp", group_col)
        .repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumns({"_part": F.spark_partition_id(), "_pos": F.monotonically_increasing_id()})
        .checkpoint()
    )
    stats = tagged.groupBy("_grp", "_part").agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_grp").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    # One row per (group, partition): bounded by the partition count times the few groups.
    numbered = tagged.join(F.broadcast(offsets.select("_grp", "_part", "_first", "_offset")), ["_grp", "_part"])
    seq = F.col("_offset") + (F.col("_pos") - F.col("_first")) + F.lit(1)
    return numbered.withColumn(seq_col, seq.cast("bigint")).drop("_grp", "_part", "_pos", "_first", "_offset")
