"""Streaming sources: message topics and append-only tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MESSAGE_COLUMNS = ["topic", "partition", "offset", "key", "value", "timestamp"]
MESSAGE_LOG_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)


@dataclass
class TopicSource:
    """Where messages come from.

    With ``bootstrap_servers`` the topic is read from Kafka from the earliest
    offset, at most ``max_per_trigger`` messages per micro-batch.  Otherwise
    ``path`` names a folder of Parquet files of messages (one message per
    row), or one such file, read at most ``max_files_per_trigger`` files per
    micro-batch (1000 by default).
    """

    path: str | None = None
    bootstrap_servers: str | None = None
    max_per_trigger: int | None = None
    max_files_per_trigger: int | None = None

    def stream(self, spark: SparkSession, topic: str) -> DataFrame:
        if self.bootstrap_servers:
            reader = (
                spark.readStream.format("kafka")
                .option("kafka.bootstrap.servers", self.bootstrap_servers)
                .option("subscribe", topic)
                .option("startingOffsets", "earliest")
            )
            if self.max_per_trigger:
                reader = reader.option("maxOffsetsPerTrigger", str(self.max_per_trigger))
            raw = reader.load()
            return raw.select(
                "topic", "partition", "offset", F.col("key").cast("string").alias("key"),
                F.col("value").cast("string").alias("value"), "timestamp",
            )
        return table_stream(spark, self.path, MESSAGE_LOG_SCHEMA, self.max_files_per_trigger).where(F.col("topic") == F.lit(topic))


def table_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows appended to a Parquet table (files added to its folder) as a stream.

    ``path`` may also be a single file: as a pattern that matches itself, either is accepted.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")
