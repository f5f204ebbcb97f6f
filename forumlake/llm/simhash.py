"""Near-duplicate documents by SimHash fingerprints.

Fingerprints within a few bits of each other are found by a generalised pigeonhole search:
the 64 bits are grouped, each group gets its own threshold, and two fingerprints can only be
close if they agree within the threshold in at least one group.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forumlake.llm.components import connected_components
from forumlake.llm.words import with_texts
from forumlake.session import new_workspace

BITS = 64
SEED = 42
#: Distinct fingerprints looked at to group the bits and to estimate candidate counts.
PLAN_SAMPLE = 20_000
#: Keys looked up for one fingerprint in one group at most, when thresholds are chosen.
MOST_PROBES = 600


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    last = max(1, len(words) - shingle_words + 1)
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle_words]), SEED) for i in range(last)), np.uint64, last
    )
    ones = np.zeros(BITS, np.int64)
    for start in range(0, last, 65_536):
        part = hashes[start : start + 65_536].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > last).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``(doc_id, fp)``: the fingerprint of every document as a signed long."""
    def work(texts: list[bytes]) -> dict:
        return {"fp": np.array([fingerprint(x, shingle_words) for x in texts], np.uint64).view(np.int64)}

    return with_texts(docs, ["doc_id"], work, T.StructType([T.StructField("fp", T.LongType())]))


def _flips(bits: list[int], most: int) -> np.ndarray:
    """Every mask that flips up to ``most`` of the given bits."""
    masks = [sum(1 << b for b in some) for k in range(most + 1) for some in combinations(bits, k)]
    return np.array(masks, np.uint64)


def _correlated_groups(sample: np.ndarray, groups: int) -> list[list[int]]:
    """Deal the bits into equal groups, each filled with the free bits most correlated with it."""
    bits = ((sample[:, None] >> np.arange(BITS, dtype=np.uint64)) & np.uint64(1)).astype(np.float64)
    bits -= bits.mean(axis=0)
    scale = np.sqrt((bits**2).sum(axis=0)) + 1e-9
    alike = np.abs(bits.T @ bits) / np.outer(scale, scale)
    free, out = set(range(BITS)), []
    for g in range(groups):
        group = [min(free)]
        free.remove(group[0])
        while len(group) < (BITS * (g + 1)) // groups - (BITS * g) // groups:
            nearest = max(sorted(free), key=lambda b: alike[b, group].sum())
            group.append(nearest)
            free.remove(nearest)
        out.append(sorted(group))
    return out


def _cost(sample: np.ndarray, bits: list[int], most: int, rows: int) -> float:
    """Estimated work for one fingerprint: keys looked up plus candidates met, in one group."""
    if most < 0:
        return 0.0
    if sum(comb(len(bits), k) for k in range(most + 1)) > MOST_PROBES:
        return float("inf")
    masks = _flips(bits, most)
    values, counts = np.unique(sample & np.uint64(sum(1 << b for b in bits)), return_counts=True)
    met = 0
    for mask in masks:
        at = np.minimum(np.searchsorted(values, values ^ mask), len(values) - 1)
        met += int((counts * counts[at] * (values[at] == values ^ mask)).sum())
    pairs = len(sample) ** 2
    return len(masks) + max(met - len(sample), 0) / pairs * rows


def plan_search(sample: np.ndarray, rows: int, max_distance: int) -> list[tuple[int, np.ndarray]]:
    """Groups of bits as masks, each with the flips to look up.

    For every number of groups m, a dynamic programme gives each group a threshold (-1: not
    searched) so that they sum to ``max_distance - m + 1`` at the least estimated work; any such
    choice finds every pair, so the sample decides the speed and never the result.
    """
    best, chosen = float("inf"), []
    for m in range(1, max_distance + 2):
        groups = _correlated_groups(sample, m)
        total = max_distance - m + 1
        table = {0: (0.0, [])}  # sum of thresholds so far -> least work, thresholds
        for bits in groups:
            costs = {t: _cost(sample, bits, t, rows) for t in range(-1, max_distance + 1)}
            nxt: dict[int, tuple[float, list[int]]] = {}
            for have, (work, ts) in table.items():
                for t, cost in costs.items():
                    if have + t not in nxt or work + cost < nxt[have + t][0]:
                        nxt[have + t] = (work + cost, [*ts, t])
            table = nxt
        work, thresholds = table.get(total, (float("inf"), []))
        if work < best:
            best = work
            chosen = [(sum(1 << b for b in g), _flips(g, t)) for g, t in zip(groups, thresholds, strict=True) if t >= 0]
    return chosen


def _signed(x: int) -> int:
    return int(np.uint64(x).view(np.int64))


def close_pairs(distinct: DataFrame, max_distance: int) -> DataFrame:
    """``(fp, other)``: every pair of distinct fingerprints at most ``max_distance`` bits apart."""
    rows = distinct.count()
    seen = distinct.orderBy(F.xxhash64("fp")).limit(PLAN_SAMPLE).collect()
    sample = np.array([r["fp"] for r in seen] or [0], np.int64).view(np.uint64)
    indexed = probed = None
    for g, (mask, flips) in enumerate(plan_search(sample, rows, max_distance)):
        own = F.col("fp").bitwiseAND(F.lit(_signed(mask)))
        index = distinct.select(F.lit(g).alias("g"), own.alias("key"), F.col("fp").alias("other"))
        around = F.explode(F.array(*[F.lit(_signed(int(x))) for x in flips]))
        probe = distinct.select("fp", own.alias("own"), around.alias("flip")).select(
            F.lit(g).alias("g"), F.col("own").bitwiseXOR(F.col("flip")).alias("key"), "fp"
        )
        indexed = index if indexed is None else indexed.union(index)
        probed = probe if probed is None else probed.union(probe)
    near = (F.col("fp") < F.col("other")) & (F.bit_count(F.col("fp").bitwiseXOR(F.col("other"))) <= max_distance)
    # Spark sizes the probes by the file that they are made from, which holds hundreds of times fewer rows, and would broadcast them.
    return probed.hint("merge").join(indexed, ["g", "key"]).where(near).select("fp", "other").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """``(doc_id, fingerprint, component_id, kept)`` for every row of ``docs(doc_id, text)``.

    Documents link when their fingerprints differ in at most ``max_distance`` bits;
    ``component_id`` is the smallest doc_id reachable over links and ``kept`` is true for that
    document.  A null text counts as empty; texts without words have fingerprint zero and link
    like any other.  A null doc_id keeps its row, takes part in no group (null component) and is
    kept.  Repeated rows stay repeated.  No documents give no rows.
    """
    spark = docs.sparkSession
    folder = new_workspace(spark, "simhash")
    fingerprints(docs, shingle_words).write.parquet(folder)
    marked = spark.read.parquet(folder)
    first = marked.where("doc_id is not null").groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    first.write.parquet(f"{folder}-first")
    first = spark.read.parquet(f"{folder}-first")
    pairs = close_pairs(first.select("fp"), max_distance)
    # ``first`` grows with the documents and its files are small for its rows, so it isn't left to be broadcast.
    ids = pairs.join(first.hint("merge"), "fp").select("other", F.col("first_id").alias("a"))
    ids = ids.join(first.withColumnRenamed("fp", "other").hint("merge"), "other").select("a", F.col("first_id").alias("b"))
    groups = connected_components(ids)
    classes = first.join(groups, first["first_id"] == groups["node"], "left").select(
        "fp", F.coalesce("component", "first_id").alias("component_id")
    )
    component = F.when(F.col("doc_id").isNotNull(), F.col("component_id"))
    return marked.join(classes.hint("merge"), "fp", "left").select(
        "doc_id",
        F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"),
    )
