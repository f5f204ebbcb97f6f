"""The lake: bronze, silver and gold tables as partitioned Parquet folders under one root.

Every table is partitioned by ``origin`` (the job that wrote the rows:
'posts', 'comments' or 'batch') and ``batch_id``.  A job writes each batch
into its own leaf partition with overwrite, so re-running a batch replaces
its earlier attempt, and dimension appends anti-join only against rows
written before the batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlake.operators.dimensions import only_new
from forumlake.session import new_workspace
from forumlake.sources.tables import other_batches, partition_path, read_if_written

PARTITION_COLUMNS = ["origin", "batch_id"]


def in_same_batches(rows: DataFrame, some: DataFrame) -> DataFrame:
    """Those of ``rows`` whose batch also holds a row of ``some``; both have the partition columns.

    The batches, one row each, are broadcast: dealt out by batch, all rows of a large one would go to one task.
    """
    return rows.join(F.broadcast(some.select(*PARTITION_COLUMNS).distinct()), PARTITION_COLUMNS, "left_semi")


class Lake:
    def __init__(self, spark: SparkSession, root: str, database_prefix: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database_prefix = database_prefix

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> "Lake":
        """A new, empty lake in its own folder under the shared root."""
        return cls(spark, new_workspace(spark, name))

    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def stored(self, layer: str, table: str) -> DataFrame | None:
        """The table with its partition columns, or None before its first write."""
        return read_if_written(self.spark, self.path(layer, table))

    def read(self, layer: str, table: str) -> DataFrame:
        stored = self.stored(layer, table)
        if stored is None:
            raise FileNotFoundError(self.path(layer, table))
        return stored.drop(*PARTITION_COLUMNS)

    def batch(self, layer: str, table: str, batch_id: int, origin: str = "batch") -> DataFrame:
        """The rows that one batch wrote."""
        mine = (F.col("origin") == F.lit(origin)) & (F.col("batch_id") == F.lit(batch_id))
        return self.stored(layer, table).where(mine).drop(*PARTITION_COLUMNS)

    def write_batch(self, layer: str, table: str, df: DataFrame, batch_id: int, origin: str = "batch") -> None:
        """Write (or rewrite) one batch's partition of a table."""
        df.write.mode("overwrite").parquet(partition_path(self.path(layer, table), batch_id, origin=origin))

    def extend(self, table: str, rows: DataFrame, key: str, batch_id: int, origin: str = "batch", layer: str = "gold") -> None:
        """Append to a table, such as a gold dimension, only the rows whose key it does not hold yet.

        The anti-join reads only the partitions of other batches (partition
        pruning), so rewriting this batch's own partition never reads from it.
        """
        stored = self.stored(layer, table)
        new = rows if stored is None else only_new(rows, other_batches(stored, batch_id, origin).select(key), key)
        self.write_batch(layer, table, new, batch_id, origin)

    def append_new(self, table: str, rows: DataFrame, key: str, batch_id: int, origin: str = "batch") -> None:
        """Append fact rows whose key is not yet in the fact table (one row per key ever)."""
        self.extend(table, rows, key, batch_id, origin)
