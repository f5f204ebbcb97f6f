"""Message topics: decoding into bronze rows and quarantining bad messages.

A message carries one JSON record in ``value``.  Offline, a topic is a
Parquet folder of messages (the columns of a Kafka record with text key and
value); on a cluster it is a Kafka topic read with ``format("kafka")``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.functions.json_fields import accept_repeated_keys, decode_record, first_mistyped_field, is_json_object, parse_variant
from forumlake.schemas import COMMENT_FIELDS, COMMENT_TOPIC, POST_FIELDS, POST_TOPIC

FIELDS_BY_TOPIC = {POST_TOPIC: POST_FIELDS, COMMENT_TOPIC: COMMENT_FIELDS}


def decode_messages(messages: DataFrame, topic: str) -> DataFrame:
    """Typed bronze rows, one per message of the topic.

    A mistyped field is null in its column only; a value that is null or not
    one JSON object gives a row of nulls.
    """
    accept_repeated_keys(messages.sparkSession)
    fields = FIELDS_BY_TOPIC[topic]
    value = F.col("value").cast("string")
    rows = messages.where(F.col("topic") == F.lit(topic))
    return rows.select(decode_record(value, fields).alias("_r")).select(
        *[F.col(f"_r.{name}").alias(name) for name, _ in fields]
    )


def quarantine(messages: DataFrame) -> DataFrame:
    """Messages of the two record topics that bronze cannot decode fully, with the reason.

    'malformed': the value is null or not one JSON object.  'mistyped': some
    schema field holds a value its column cannot take; ``field`` names the
    first such field in schema order.
    """
    accept_repeated_keys(messages.sparkSession)
    out = None
    for topic, fields in FIELDS_BY_TOPIC.items():
        value = F.col("value").cast("string")
        rows = messages.where(F.col("topic") == F.lit(topic)).withColumn("_v", parse_variant(value))
        whole = is_json_object(value, F.col("_v"))
        mistyped = first_mistyped_field(value, fields, F.col("_v"))
        classified = rows.select(
            "topic", "partition", "offset",
            F.when(~whole, F.lit("malformed")).when(mistyped.isNotNull(), F.lit("mistyped")).alias("reason"),
            F.when(whole, mistyped).alias("field"),
        ).where(F.col("reason").isNotNull())
        out = classified if out is None else out.unionByName(classified)
    return out
