"""Whitening embeddings by the covariance of their distinct values.

Equal vectors are grouped first.  Each distinct one enters the covariance once, or as often as it occurs, is
whitened once, and the result is joined back to every row that holds it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlake.llm.vectors import as_lists, as_matrix, padded, whole_vectors
from forumlake.session import new_workspace

#: Added to every whole component, so that all are positive for any usual embedding.
OFFSET = 1_000_000
#: Vectors held by more than one row in this many are joined by a broadcast of at most as many vectors.
HOT = 1000
#: Vectors multiplied at a time within a task.
ROWS_AT_A_TIME = 4096

SCHEMA = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def column_sums(table: DataFrame, column: str, size: int) -> np.ndarray:
    """The weighted sum of each component."""
    each = table.select("weight", F.posexplode(column).alias("i", "value"))
    sums = {r["i"]: r["total"] for r in each.groupBy("i").agg(F.sum(F.col("value") * F.col("weight")).alias("total")).collect()}
    return np.array([sums[i] for i in range(size)])


def _add_parts(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The sum of one row of the matrix over all tasks."""
    i, total = 0, 0.0
    for rows in parts:
        i, total = rows["i"].iloc[0], total + np.stack(rows["products"].to_numpy()).sum(axis=0)
    yield pd.DataFrame({"i": [i], "products": [total]})


def covariance(table: DataFrame, column: str, size: int, weights: int, centre: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The weighted covariance of ``column``; ``centre`` takes the mean off a block of vectors before they are multiplied."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_A_TIME):
                part = batch.slice(start, ROWS_AT_A_TIME)
                x = centre(as_matrix(part.column(column), size))
                total += (x * part.column("weight").to_numpy()[:, None]).T @ x
        yield pa.RecordBatch.from_pydict({"i": pa.array(range(size), pa.int32()), "products": as_lists(total)})

    schema = "i int, products array<double>"
    parts = table.select("weight", column).mapInArrow(multiply, schema)
    rows = parts.groupBy("i").applyInPandas(_add_parts, schema).toPandas().sort_values("i")
    return np.stack(rows["products"].to_numpy()) / weights


def principal_axes(cov: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues that are more than rounding errors, and their unit eigenvectors as columns."""
    values, vectors = np.linalg.eigh(cov)
    values, vectors = values[::-1][:most], vectors[:, ::-1][:, :most]
    real = values > max(values[0], 0) * len(cov) * np.finfo(float).eps
    return values[real], vectors[:, real]


def _deviations(apart: np.ndarray) -> pa.Array:
    """Sums of squares of whole numbers: exact, and null where they don't fit 64 bits."""
    rough = (apart.astype(float) ** 2).sum(axis=1)
    exact = (apart**2).sum(axis=1)
    return pa.array(exact, mask=rough >= 2.0**63)


def _join_copies(rows: DataFrame, whitened: DataFrame, n_rows: int) -> DataFrame:
    """Give every row the result of its vector.  The few vectors that very many rows share don't go through the shuffle."""
    hot: Column = F.col("copies") * HOT > n_rows
    often = F.broadcast(whitened.where(hot))
    rest = rows.join(often.select("key"), "key", "left_anti").join(whitened.where(~hot), "key")
    return rows.join(often, "key").unionByName(rest)


def whiten(vectors: DataFrame, components: int = 16, scale: int = 64, weigh_copies: bool = False) -> DataFrame:
    """Each row of ``vectors(vec_id, embedding)`` along the main axes of all, with unit variance on each.

    Components become whole numbers x, ``scale`` to one.  The mean and covariance are those of the distinct vectors,
    each counted once, or as often as it occurs with ``weigh_copies``; n is the number counted and S their sum.  One row
    per vector and axis, axes from 1 by falling variance:

    * ``deviation``: the squared length of n*x - S, exact; null if it doesn't fit 64 bits,
    * ``whitened``: the place along the axis, divided by its standard deviation,
    * ``explained``: the axis's share of the variance,
    * ``identity_error``: how far the covariance of the whitened vectors is from the identity, in its worst entry.

    Null vectors and those with a null or non-finite component are left out.  Shorter vectors are filled up with zeros.
    Axes without variance are left out, so an empty table and one of equal vectors give no rows.  Repeated rows and
    null ids are kept.
    """
    spark = vectors.sparkSession
    folder = new_workspace(spark, "whitening")
    # A digest stands for the vector when results are joined back, so that vectors are shuffled once only.
    rows = whole_vectors(vectors, scale).withColumn("key", F.unhex(F.sha2(F.col("x").cast("string"), 256)))
    rows.groupBy("key", "x").agg(F.count(F.lit(1)).alias("copies")).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    weight = F.col("copies") if weigh_copies else F.lit(1).cast("long")
    distinct = distinct.withColumn("weight", weight)
    n, n_rows, size = distinct.agg(F.sum("weight"), F.sum("copies"), F.max(F.size("x"))).first()
    if not size:
        return spark.createDataFrame([], SCHEMA)
    distinct = distinct.withColumn("x", F.transform(padded(F.col("x"), size), lambda c: c.cast("long") + OFFSET))
    sums = column_sums(distinct, "x", size)

    cov = covariance(distinct, "x", size, n, lambda x: (n * x - sums) / n)
    variances, axes = principal_axes(cov, components)
    if not len(variances):
        return spark.createDataFrame([], SCHEMA)
    projection = axes / np.sqrt(variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = n * as_matrix(batch.column("x"), size) - sums
            columns = [batch.column(c) for c in ("key", "copies", "weight")]
            yield pa.RecordBatch.from_arrays(
                [*columns, _deviations(apart), as_lists(apart / n @ projection)],
                ["key", "copies", "weight", "deviation", "whitened"],
            )

    schema = "key binary, copies long, weight long, deviation long, whitened array<double>"
    distinct.select("key", "copies", "weight", "x").mapInArrow(project, schema).write.parquet(f"{folder}/whitened")
    whitened = spark.read.parquet(f"{folder}/whitened")
    mean = column_sums(whitened, "whitened", len(variances)) / n
    error = np.abs(covariance(whitened, "whitened", len(variances), n, lambda w: w - mean) - np.eye(len(variances))).max()

    shares = F.array(*(F.lit(float(v)) for v in variances / np.trace(cov)))
    return _join_copies(rows.select("vec_id", "key"), whitened.drop("weight"), n_rows).select(
        "vec_id", "deviation", F.posexplode("whitened").alias("i", "whitened")
    ).select(
        "vec_id", (F.col("i") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("i")).alias("explained"), F.lit(float(error)).alias("identity_error"),
    )
