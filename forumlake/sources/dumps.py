"""Raw monthly dump files: trimming, typed scanning and staging.

Dump lines are JSON records with more fields than the schema, sometimes
missing fields, mistyped values or broken lines.  File names start with
``RS_`` (posts) or ``RC_`` (comments).
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlake.functions.json_fields import accept_repeated_keys, decode_record, is_json_object, parse_variant, trim_record
from forumlake.schemas import FIELDS_BY_KIND

FILE_PREFIX = {"posts": "RS_", "comments": "RC_"}
STAGING_COLUMNS = ["oid", "coll", "doc"]


def _of_kind(lines: DataFrame, kind: str) -> DataFrame:
    return lines.where(F.col("file").startswith(FILE_PREFIX[kind]))


def trim_dump(lines: DataFrame, kind: str) -> DataFrame:
    """``(line_id, file, record)`` for each line of the kind that is one JSON object.

    ``record`` holds exactly the kind's schema fields with their JSON values
    unchanged (mistyped values included; a missing field is null).  Empty,
    blank, truncated and non-object lines are skipped.
    """
    accept_repeated_keys(lines.sparkSession)
    names = [name for name, _ in FIELDS_BY_KIND[kind]]
    rows = _of_kind(lines, kind).withColumn("_v", parse_variant(F.col("line")))
    return rows.where(is_json_object(F.col("line"), F.col("_v"))).select(
        "line_id", "file", trim_record(F.col("_v"), names).alias("record")
    )


def write_json_lines(trimmed: DataFrame, folder: str) -> None:
    """Write trimmed records as JSON-lines text files into ``folder``."""
    trimmed.select(F.col("record").alias("value")).write.mode("overwrite").text(folder)


def scan_dump(lines: DataFrame, kind: str) -> DataFrame:
    """Typed rows of the kind's dump lines, plus ``corrupt`` for lines that are not objects.

    Empty and blank lines give no row; a broken line gives a row of nulls
    whose ``corrupt`` column holds the line.
    """
    accept_repeated_keys(lines.sparkSession)
    fields = FIELDS_BY_KIND[kind]
    rows = _of_kind(lines, kind).where(~F.col("line").rlike(r"^\s*$")).withColumn("_v", parse_variant(F.col("line")))
    decoded = rows.select(
        "line_id",
        decode_record(F.col("line"), fields, F.col("_v")).alias("_r"),
        F.when(~is_json_object(F.col("line"), F.col("_v")), F.col("line")).alias("corrupt"),
    )
    return decoded.select("line_id", *[F.col(f"_r.{name}").alias(name) for name, _ in fields], "corrupt")


def typed_records(lines: DataFrame, kind: str) -> DataFrame:
    """The kind's records with the typed columns of bronze, without broken lines."""
    return scan_dump(lines, kind).where(F.col("corrupt").isNull()).drop("line_id", "corrupt")


def new_object_ids(load_started_ns: int):
    """Increasing 24-hex-digit document ids, sortable like load order.

    10 digits of the moment the load started, then 14 of a per-row number.
    """
    part = F.spark_partition_id().cast("long")
    position = F.monotonically_increasing_id() - F.shiftleft(part, 33)
    return object_id(load_started_ns, part, position)


def object_id(load_started_ns: int, part: Column, position: Column) -> Column:
    """The id of a row: the load's start in steps of 2 ms (room until the year 2039), its partition
    (24 bits: 16.7 million) and its position there (32 bits)."""
    moment = load_started_ns // 2_000_000
    row = F.shiftleft(part.cast("long"), 32) + position
    return F.concat(F.lit(f"{moment:010x}"), F.lpad(F.lower(F.hex(row)), 14, "0"))


def stage_documents(lines: DataFrame, load_started_ns: int | None = None) -> DataFrame:
    """Trimmed documents of both kinds as staging rows ``(oid, coll, doc)``."""
    started = time.time_ns() if load_started_ns is None else load_started_ns
    docs = None
    for kind in FILE_PREFIX:
        part = trim_dump(lines, kind).where(~F.col("record").isNull()).select(
            F.lit(kind).alias("coll"), F.col("record").alias("doc"), "line_id"
        )
        docs = part if docs is None else docs.unionByName(part)
    return docs.withColumn("oid", new_object_ids(started)).select(*STAGING_COLUMNS)


def bulk_load(lines: DataFrame, staging_root: str, load_id: int | None = None) -> DataFrame:
    """Append the trimmed documents to the staging table and count them per collection.

    The run writes its own ``load_id`` partition, so the count reads exactly
    what this run appended; loading the same lines again appends again.
    """
    started = time.time_ns()
    load = started if load_id is None else load_id
    staged = stage_documents(lines, started)
    target = f"{staging_root}/load_id={load}"
    staged.write.mode("overwrite").parquet(target)
    written = lines.sparkSession.read.parquet(target)
    return written.groupBy("coll").agg(F.count(F.lit(1)).alias("loaded"))
