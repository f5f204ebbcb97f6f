"""Choosing one row per record id among repeated deliveries.

Both choices are aggregations, not windows: each map task first reduces the
rows of an id it holds to one, so repeated deliveries and hot ids never pile
up in a single reduce task.  Ties are broken on the whole row, so the choice
is the same on every run and after any retry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _row(df: DataFrame):
    return F.struct(*[F.col(c) for c in df.columns]).alias("row")


def _keep(df: DataFrame, key: str, order: str, columns: list[str] | None) -> DataFrame:
    if columns is None:
        return df
    wanted = {key, order, *columns}
    return df.select(*[c for c in df.columns if c in wanted])


def first_delivery(df: DataFrame, key: str = "id", order: str = "retrieved_on",
                   columns: list[str] | None = None) -> DataFrame:
    """One row per non-null ``key``: the row with the smallest ``order`` (nulls last).

    This is the row the gold layer describes a post or comment by: the first
    crawl of it.  Pass ``columns`` when only some columns are needed: the scan
    then reads only those, and rows that tie on ``order`` are told apart by them.
    """
    df = _keep(df, key, order, columns)
    pick = F.min(F.struct(F.col(order).isNull().alias("late"), F.col(order).alias("ord"), _row(df)))
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(pick.alias("_pick")).select("_pick.row.*")


def latest_version(df: DataFrame, key: str = "id", order: str = "retrieved_on") -> DataFrame:
    """One row per non-null ``key``: the row with the greatest ``order``; a null
    ``order`` counts as older than any value.

    The choice is associative, commutative and idempotent, so folding batches
    into a state table with it gives the same state for any split and order
    of batches, and re-applying a batch changes nothing.
    """
    pick = F.max(F.struct(F.col(order).isNotNull().alias("known"), F.col(order).alias("ord"), _row(df)))
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(pick.alias("_pick")).select("_pick.row.*")
