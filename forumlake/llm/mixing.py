"""Mixing sources to target weights by temperature.

Source shares are raised to a power between 1 (as they are) and 0 (all equal) and normalised.
Each source is then dealt out in permuted passes over its documents until its budget is met.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumlake.session import new_workspace

WORD = r"[^\x20\x09-\x0D]+"
#: Permuted blocks that each source is cut into.
BLOCKS = 1024
#: Stands for a null source.
NO_SOURCE = "\0"


def weights(tokens: np.ndarray, power: float) -> np.ndarray:
    logs = power * np.log(tokens)
    out = np.exp(logs - logs.max())
    return out / out.sum()


def passes(tokens: np.ndarray, power: float, budget: float | None) -> np.ndarray:
    """Passes over each source; without a budget, the least number that uses every document at least once."""
    share = weights(tokens, power) / tokens
    return share * budget if budget else share / share.min()


def solve_power(tokens: np.ndarray, most_passes: float | None, entropy: float | None, budget: float | None) -> float:
    """Bisect for the lowest power whose passes stay within ``most_passes``, or, given ``entropy`` (in
    nats), the power whose weights have it.  The ends 0 and 1 stand for limits that can't be met."""
    low, high = 0.0, 1.0

    def too_even(power: float) -> bool:
        w = weights(tokens, power)
        if entropy is not None and -(w * np.log(np.maximum(w, 1e-300))).sum() > entropy:
            return True
        return most_passes is not None and passes(tokens, power, budget).max() > most_passes

    if not too_even(low):
        return low
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if too_even(middle) else (low, middle)
    return high


def _place(turn: Column) -> Column:
    """Where a document stands in its source's permutation of a turn, from 0 to 1."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", "text", turn), 11) / F.lit(float(1 << 53))


def plan_mixture(
    docs: DataFrame, most_passes: float | None = 2.0, entropy: float | None = None, budget_tokens: float | None = None
) -> DataFrame:
    """Per source: ``tokens``, its ``weight`` in the mixture, whole ``passes`` over it, and the part of its
    first permutation (``cut``) that makes up a last, unfinished pass."""
    spark = docs.sparkSession
    folder = new_workspace(spark, "mixture")
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
    block = F.floor(_place(F.lit(0)) * BLOCKS).cast("int")
    sized = docs.select(F.coalesce("source", F.lit(NO_SOURCE)).alias("source"), block.alias("block"), words.alias("n"))
    sized.groupBy("source", "block").agg(F.sum("n").alias("tokens")).write.parquet(folder)
    blocks = spark.read.parquet(folder)

    # One row for each source.
    table = blocks.groupBy("source").agg(F.sum("tokens").alias("total")).orderBy("source").toPandas()
    tokens = table["total"].to_numpy(np.float64)
    filled, share, times = tokens > 0, np.zeros(len(table)), np.ones(len(table))
    if filled.any():
        power = solve_power(tokens[filled], most_passes, entropy, budget_tokens)
        share[filled] = weights(tokens[filled], power)
        times[filled] = passes(tokens[filled], power, budget_tokens)
    rows = [
        (name, int(n), float(w), int(t + 1e-9), float(max(0.0, t - int(t + 1e-9)) * n))
        for name, n, w, t in zip(table["source"], tokens, share, times, strict=True)
    ]
    plan = spark.createDataFrame(rows, "source string, total long, weight double, passes int, rest double")

    upto = F.sum("tokens").over(Window.partitionBy("source").orderBy("block"))
    filling = blocks.join(F.broadcast(plan.select("source", "rest")), "source").withColumn("upto", upto)
    reached = filling.where("rest > 0 and tokens > 0 and upto >= rest").groupBy("source").agg(
        F.min(F.struct("block", ((F.col("rest") - F.col("upto")) / F.col("tokens") + 1).alias("part"))).alias("last")
    )
    cut = F.coalesce((F.col("last.block") + F.col("last.part")) / BLOCKS, F.lit(0.0))
    return plan.join(reached, "source", "left").select("source", F.col("total").alias("tokens"), "weight", "passes", cut.alias("cut"))


def mix(docs: DataFrame, plan: DataFrame, turn: str = "mix_pass", position: str = "mix_position", weight: str = "mix_weight") -> DataFrame:
    """The mixture: rows of ``docs``, as often as the plan says.

    ``turn`` counts the passes from 0; ``position`` (0 to 1) is the place in the mixture: any stretch
    of positions holds the sources by their weights, in random order.  Tokens are words.  Planned
    without a token budget, every document is used at least once; with one, sources over their
    share are used in part.  Rows with a null source form a source of their own, and sources
    without any word are used once.  Repeated rows are mixed alike, and no documents give no rows.
    """
    named = plan.select(F.struct("*").alias("_plan"))
    source = F.coalesce(docs["source"], F.lit(NO_SOURCE))
    joined = docs.join(F.broadcast(named), source == F.col("_plan.source"))  # one row for each source
    whole, cut = F.col("_plan.passes"), F.col("_plan.cut")
    first = _place(F.lit(0))
    times = whole + (first < cut).cast("int")
    dealt = joined.where(times > 0).withColumn(turn, F.explode(F.sequence(F.lit(0), times - 1)))
    length = whole + F.when(cut > 0, cut).otherwise(0.0)
    place = F.when(F.col(turn) < whole, F.col(turn) + _place(F.col(turn) + 1)).otherwise(whole + first)
    return dealt.select(*docs.columns, turn, (place / length).alias(position), F.col("_plan.weight").alias(weight))
