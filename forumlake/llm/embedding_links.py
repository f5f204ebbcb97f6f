"""Near-duplicate embeddings by iterative quantisation and multi-index Hamming tables.

A rotation learned on a sample turns vectors into balanced binary codes.  The code is cut into
tables; vectors that agree in a table's part of the code are compared by their original values.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forumlake.llm.components import connected_components
from forumlake.session import new_workspace

#: Vectors the rotation is fitted on at most; every vector is indexed.
FIT_SAMPLE = 10_000
FIT_ROUNDS = 50
#: Vectors in a block: smaller table entries share a group of rows, larger ones are dealt out, and each two blocks compared.
BLOCK_ROWS = 4096
#: Rows of a block compared with all others at a time.
STRIPE = 512


def learn_rotation(sample: np.ndarray, bits: int, rounds: int = FIT_ROUNDS, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """``(centre, projection)`` whose signs are the code bits: principal axes, then the rotation
    that brings the projected vectors closest to the corners of a cube."""
    centre = sample.mean(axis=0)
    x = sample - centre
    _, axes = np.linalg.eigh(x.T @ x)
    axes = axes[:, ::-1][:, :bits]
    low = x @ axes
    rotation, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(axes.shape[1], axes.shape[1])))
    for _ in range(rounds):
        corners = np.where(low @ rotation >= 0, 1.0, -1.0)
        u, _, v = np.linalg.svd(corners.T @ low)
        rotation = (u @ v).T
    return centre, axes @ rotation


class Forest:
    """Groups of positions 0..n-1, each named by its smallest member."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            ra, rb = self.root[a], self.root[b]
            apart = ra != rb
            a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
            np.minimum.at(self.root, np.maximum(ra, rb), np.minimum(ra, rb))
            while (up := self.root[self.root]).tobytes() != self.root.tobytes():
                self.root = up


def _unit(vectors: pd.Series, size: int) -> np.ndarray:
    x = np.stack(vectors.to_numpy()).astype(np.float64).reshape(len(vectors), size)
    x /= np.abs(x).max(axis=1, keepdims=True)  # keeps the squares of very large or small values finite
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _compare_blocks(least: float):
    """Links within each block of rows.  A pair that shares earlier tables too is counted there."""

    def work(rows: pd.DataFrame) -> pd.DataFrame:
        block = rows[["t", "part", "lo", "hi", "label", "size"]].to_numpy(np.int64)
        ids, copies, chunk = (rows[c].to_numpy() for c in ("rep_id", "copies", "chunk"))
        order = np.lexsort((ids, *block.T))
        ends = np.flatnonzero((np.diff(block[order], axis=0) != 0).any(axis=1)) + 1
        out = {"rep_id": [], "links": [], "nearest": []}
        for at in np.split(order, ends):
            if len(at) < 2:
                continue
            table, _, low, high, _, size = block[at[0]]
            x = _unit(rows["v"].iloc[at], size)
            codes = np.stack(rows["code"].iloc[at].to_numpy())
            links, groups = np.zeros(len(at), np.int64), Forest(len(at))
            for start in range(0, len(at), STRIPE):
                a, b = np.nonzero(x[start : start + STRIPE] @ x[start:].T >= least)
                a, b = a + start, b + start
                wanted = (a < b) & ~(codes[a, :table] == codes[b, :table]).any(axis=1)
                if low != high:
                    wanted &= chunk[at[a]] != chunk[at[b]]
                a, b = a[wanted], b[wanted]
                links += np.bincount(a, copies[at[b]], len(at)).astype(np.int64) + np.bincount(b, copies[at[a]], len(at)).astype(np.int64)
                groups.link(a, b)
            found = links > 0
            for name, values in zip(out, (ids[at][found], links[found], ids[at][groups.root[found]]), strict=True):
                out[name].append(values)
        return pd.DataFrame({name: np.concatenate([np.zeros(0, np.int64), *values]) for name, values in out.items()})

    return work


def near_duplicates(vectors: DataFrame, least: float = 0.93, bits: int = 64, tables: int = 8) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors(vec_id, embedding, label)``.

    Vectors of equal, non-null label link when their cosine is at least ``least``.  Candidates share
    one of the ``tables`` parts of their code: pairs fewer than ``tables`` bits apart always do,
    and others mostly.  ``n_links`` counts the other vectors linked directly, ``component_id`` is
    the smallest vec_id reachable and ``kept`` marks that vector.  Null, empty and zero vectors,
    vectors with a null or non-finite value and rows with a null label or vec_id link with
    nothing.  Equal vectors are compared once and counted as often as they occur.
    """
    spark = vectors.sparkSession
    folder = new_workspace(spark, "embedding-links")
    rows = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("v"))
    usable = F.coalesce(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.exists("v", lambda x: x != 0)
        & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))),
        F.lit(False),
    )
    good = rows.where(usable)
    distinct = good.groupBy("label", "v").agg(F.min("vec_id").alias("rep_id"), F.count(F.lit(1)).alias("copies"))
    distinct = distinct.withColumn("size", F.size("v"))
    distinct.write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")

    seen = distinct.select("v", "size").orderBy(F.xxhash64("v")).limit(FIT_SAMPLE).toArrow().to_pandas()
    links = spark.createDataFrame([], "rep_id long, links long, nearest long")
    if len(seen):
        links = _links(distinct, seen, least, bits, tables)
    links.write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")

    groups = connected_components(links.select("rep_id", "nearest"))
    degree = links.groupBy("rep_id").agg(F.sum("links").alias("links"))
    classes = distinct.join(degree, "rep_id", "left").join(groups, F.col("rep_id") == F.col("node"), "left").select(
        "label", "v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "rep_id").alias("component_id"),
    )
    linked = good.join(classes, ["label", "v"]).select("vec_id", "n_links", "component_id")
    alone = rows.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def number_of_groups(entries: DataFrame, block: int) -> int:
    """Groups of about ``block`` rows for ``entries(n, chunks)``: each of n rows meets every chunk of its entry."""
    return max(1, (entries.agg(F.sum(F.col("n") * F.col("chunks"))).first()[0] or 0) // block)


def _links(distinct: DataFrame, seen: pd.DataFrame, least: float, bits: int, tables: int) -> DataFrame:
    """Per compared vector and table entry: links found, and the smallest id it hangs together with there."""
    size = int(seen["size"].mode()[0])
    centre, projection = learn_rotation(_unit(seen["v"][seen["size"] == size], size), bits)
    width = -(-bits // tables)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            x = np.zeros((len(rows), size))
            for n, part in rows.groupby(rows["size"].to_numpy()):  # other lengths: cut or filled up for the code only
                x[rows["size"].to_numpy() == n, : min(n, size)] = _unit(part["v"], int(n))[:, :size]
            ones = np.zeros((len(rows), width * tables), np.int64)
            ones[:, : projection.shape[1]] = (x - centre) @ projection >= 0
            parts = ones.reshape(len(rows), tables, width) @ (1 << np.arange(width))
            yield rows.assign(code=list(parts))

    schema = T.StructType([*distinct.schema.fields, T.StructField("code", T.ArrayType(T.LongType()))])
    coded = distinct.mapInPandas(encode, schema)
    entries = coded.select("*", F.posexplode("code").alias("t", "part"))
    # One row per table entry: at most tables * 2^(bits / tables) rows.
    folder = new_workspace(distinct.sparkSession, "table-entries")
    entries.groupBy("t", "part").agg(F.count(F.lit(1)).alias("n")).withColumn("chunks", F.ceil(F.col("n") / BLOCK_ROWS).cast("int")).write.parquet(folder)
    counted = distinct.sparkSession.read.parquet(folder)
    dealt = entries.join(counted.drop("n"), ["t", "part"]).withColumn("chunk", F.pmod(F.xxhash64("rep_id"), F.col("chunks")).cast("int"))
    blocks = dealt.select("*", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("other")).select(
        "rep_id", "label", "size", "v", "copies", "code", "t", "part", "chunk",
        F.least("chunk", "other").alias("lo"), F.greatest("chunk", "other").alias("hi"),
    )
    groups = number_of_groups(counted, BLOCK_ROWS)
    group = F.pmod(F.xxhash64("t", "part", "lo", "hi"), F.lit(groups))
    return blocks.groupBy(group.alias("g")).applyInPandas(
        lambda _, rows: _compare_blocks(least)(rows), "rep_id long, links long, nearest long"
    )
