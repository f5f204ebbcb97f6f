"""Choosing the labelled rows that a model may learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """The fold 0..folds-1 of a document: the CRC-32 of its id as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def labelled(labels: DataFrame, column: str, folds: int | None = None, held_out: int = 0) -> DataFrame:
    """``(doc_id, label)`` of all rows, or of those outside the held-out fold if there are ``folds``.

    Rows with a null id or label, or another value than 0 and 1, are left out.
    """
    rows = labels.select("doc_id", F.col(column).cast("int").alias("label")).where("doc_id is not null and label in (0, 1)")
    return rows if folds is None else rows.where(fold(F.col("doc_id"), folds) != held_out)
