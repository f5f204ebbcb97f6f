"""Exact search for the vectors with the largest inner products, by impact-ordered postings.

An index over a block of vectors holds postings in segments, those of the largest absolute values first.  Queries add
up scores segment by segment.  What the segments not yet read can add to a score is bounded by
the length of what they hold, so once that proves all but a few vectors out, reading stops and those few are scored
exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumlake.llm.vectors import as_matrix, padded, whole_vectors
from forumlake.session import new_workspace

#: Vectors in a block of the index, and queries that are put to it at a time by one task.
BLOCK_ROWS = 4096
#: Queries that read the postings together.
BATCH = 64
#: Impacts are cut to about so many levels.
LEVELS = 64
#: Reading stops once this share of a block's vectors can still be among the best.
FEW = 0.02
#: Share of a score's bound added to it against rounding.
SLACK = 1e-9


class ImpactIndex:
    """A block of whole-number vectors as posting segments, one for each range of impacts, the largest first.

    A segment has a list per component of the vectors whose value lies in its range.  Embeddings have few zeros, so
    the lists of a segment are kept side by side as a matrix, and many queries read it in one product.
    """

    def __init__(self, rows: np.ndarray):
        self.rows = rows
        sizes = np.abs(rows)
        top = int(sizes.max(initial=0))
        step = 1 << max(0, (top // LEVELS).bit_length())
        impacts = np.sign(rows) * (sizes // step * step)
        lengths = np.sqrt((rows.astype(float) ** 2).sum(axis=1))
        #: ``(segment, length of what each vector holds beyond it and those before)``.
        self.segments: list[tuple[np.ndarray, np.ndarray]] = []
        while top >= step or not self.segments:
            low = top // 2
            segment = np.where((np.abs(impacts) > low) & (np.abs(impacts) <= top), impacts, 0).astype(float)
            left = np.where(np.abs(impacts) > low, rows - impacts, rows).astype(float)
            self.segments.append((segment, np.sqrt((left**2).sum(axis=1)) + SLACK * lengths))
            top = low

    def possible(self, queries: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of positions of queries and vectors, among them the ``k`` best of each query and all their ties.

        ``own`` marks pairs that don't count.
        """
        weights = queries.astype(float)
        lengths = np.sqrt((weights**2).sum(axis=1))
        scores = np.zeros(own.shape)
        maybe = ~own
        for segment, rest in self.segments:
            scores += weights @ segment.T
            if np.ptp(scores) <= 2 * rest.min() * lengths.min():
                continue  # the bounds are still too wide to rule out any vector
            spread = lengths[:, None] * rest
            if len(rest) > k:
                least = np.partition(np.where(own, -np.inf, scores - spread), -k, axis=1)[:, -k, None]
                maybe = (scores + spread >= least) & ~own
            if maybe.mean() <= FEW:
                break
        return np.nonzero(maybe)

    def best(self, queries: np.ndarray, query_ids: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
        """``(query_id, vec_id, score)`` of the ``k`` best vectors of each query, ties to the smaller id."""
        found = []
        for start in range(0, len(queries), BATCH):
            part, names = queries[start : start + BATCH], query_ids[start : start + BATCH]
            query, at = self.possible(part, names[:, None] == ids, k)
            scores = np.concatenate([np.zeros(0, np.int64), *(
                np.einsum("ij,ij->i", self.rows[at[i : i + BLOCK_ROWS]], part[query[i : i + BLOCK_ROWS]]) for i in range(0, len(at), BLOCK_ROWS)
            )])
            order = np.lexsort((ids[at], -scores, query))
            at, query, scores = at[order], query[order], scores[order]
            first = np.searchsorted(query, query)
            wanted = np.arange(len(query)) - first < k
            found.append((names[query[wanted]], ids[at[wanted]], scores[wanted]))
        return tuple(map(np.concatenate, zip(*found, strict=True)))


def _search_block(size: int, k: int):
    """The best of one block of vectors for each query that shares its group."""

    def work(rows: pa.Table) -> pa.Table:
        asks = rows.column("asks").to_numpy()
        x, ids = as_matrix(rows.column("x"), size).astype(np.int64), rows.column("vec_id").to_numpy()
        found = [np.zeros(0, np.int64)] * 3
        if asks.any() and not asks.all():
            found = ImpactIndex(x[~asks]).best(x[asks], ids[asks], ids[~asks], k)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), found, strict=True)))

    return work


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 20, scale: int = 64) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` vectors with the largest inner products for each query.

    Both tables have ``vec_id`` and ``embedding``.  Components are multiplied by ``scale`` and rounded down, so scores
    are whole and exact; the rank counts from 1, ties go to the smaller vec_id.  A vector with the query's own id is no
    match for it; fewer than ``k`` others are all returned.  Null vectors, those with a null or non-finite component and
    rows without an id take no part.  Shorter vectors are filled up with zeros.  Repeated rows count once; an id with
    several vectors is ranked by the best of them.  An empty table gives no rows.
    """
    spark = vectors.sparkSession
    folder = new_workspace(spark, "exact-search")
    # Of equal vectors, only the k smallest ids besides the query's own can be among the best k.
    same = Window.partitionBy("x").orderBy("vec_id")
    rows = whole_vectors(vectors, scale).where("vec_id is not null").withColumn("place", F.dense_rank().over(same))
    rows.where(F.col("place") <= k + 1).select("vec_id", "x").distinct().write.parquet(f"{folder}/vectors")
    whole_vectors(queries, scale).where("vec_id is not null").distinct().write.parquet(f"{folder}/queries")
    rows, asked = spark.read.parquet(f"{folder}/vectors"), spark.read.parquet(f"{folder}/queries")
    (n_rows, size), (n_asked, longest) = (t.agg(F.count(F.lit(1)), F.max(F.size("x"))).first() for t in (rows, asked))
    size = max(size or 0, longest or 0)
    row_blocks, query_blocks = (max(1, -(-n // BLOCK_ROWS)) for n in (n_rows, n_asked))

    def dealt(table: DataFrame, asks: bool, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        """Each row in its block, once for each block of the other table."""
        block = F.pmod(F.xxhash64("vec_id", "x"), F.lit(own_blocks)).alias(own)
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_blocks - 1).cast("long"))).alias(other)
        return table.select("vec_id", padded(F.col("x"), size).alias("x"), F.lit(asks).alias("asks"), block, every)

    both = dealt(rows, False, "r", row_blocks, "q", query_blocks).unionByName(dealt(asked, True, "q", query_blocks, "r", row_blocks))
    tasks = min(4 * row_blocks * query_blocks, 20_000)
    found = both.repartition(tasks, "r", "q").groupBy("r", "q").applyInArrow(_search_block(size, k), "query_id long, vec_id long, score long")
    once = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return once.select("query_id", F.row_number().over(order).alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
