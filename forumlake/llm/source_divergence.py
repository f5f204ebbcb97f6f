"""How the vocabulary of each source differs from that of other sources and of its language.

``bytes.translate`` lowers the letters and blanks the separators of a text in one pass, ``bytes.split`` cuts it
into terms, and a ``Counter`` per document gives the sparse counts that Spark adds up.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import accumulate, chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forumlake.llm.words import with_texts
from forumlake.session import new_workspace

#: Shares of a vocabulary are whole parts of this number.
UNIT = 1_000_000_000
#: A-Z become a-z; a-z and all bytes of other characters than ASCII stay; everything else becomes a blank.
LETTERS = bytes(b if b > 127 or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))
#: Shares compared at a time within a task.
CELLS = 1 << 20


def count_terms(texts: list[bytes]) -> dict[str, pa.Array]:
    """For each text its different terms and how often each occurs in it."""
    counts = [Counter(text.translate(LETTERS).split()) for text in texts]
    ends = pa.array([0, *accumulate(map(len, counts))], pa.int32())
    terms = pa.array(chain.from_iterable(counts), pa.binary()).cast(pa.string())
    times = pa.array(chain.from_iterable(c.values() for c in counts), pa.int64())
    return {"terms": pa.ListArray.from_arrays(ends, terms), "times": pa.ListArray.from_arrays(ends, times)}


def _share(count: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term among ``total`` occurrences of ``terms`` terms; exact for any counts."""
    parts = (count + 1).cast("decimal(20,0)") * F.lit(UNIT).cast("decimal(10,0)")
    return F.call_function("div", parts, (total + terms).cast("decimal(20,0)")) + 1


def _divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


def _compare_sources(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Divergences of all pairs of a language's sources, added up over the terms of a task."""
    sums: dict[str, np.ndarray] = {}
    for rows in batches:
        for lang, shares in rows.groupby("lang")["shares"]:
            width = len(shares.iloc[0])
            total = sums.setdefault(lang, np.zeros((width, width), np.int64))
            step = max(1, CELLS // width)
            for start in range(0, len(shares), step):
                p = np.stack(shares.iloc[start : start + step].to_numpy())
                for i in range(width):
                    total[i] += _divergence(p[:, i : i + 1], p).sum(axis=0)
    for lang, total in sums.items():
        for i, values in enumerate(total):
            yield pd.DataFrame({"lang": lang, "i": i, "j": np.arange(len(values)), "value": values})


def source_divergence(docs: DataFrame, least_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """``(lang, source, part, item, value, rank)`` for ``docs(text, lang, source)``.

    Terms are runs of letters and of characters beyond ASCII, with A-Z lowered.  A language keeps the terms found in
    at least ``least_docs`` of its documents.  Each source gives every kept term a smoothed share p, in parts of
    ``UNIT``; compared with another share q it diverges by (p - q)^2 / q, rounded down.

    * Part ``pair``: for each other source of the language, the divergences from it, added up over all kept terms.
    * Part ``term``: the ``top_terms`` terms that the source uses more than its language does as a whole, with their
      divergence from the language.

    Ranks count from 1, the largest value first, ties by the bytes of the item.  A null text, language or source counts
    as empty.  A source without terms takes part in all pairs; a language without kept terms has pairs of value 0.
    Each row is a document, repeated ones too.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    folder = new_workspace(spark, "source-divergence")
    docs = docs.select("text", *(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")))
    lists = T.StructType().add("terms", T.ArrayType(T.StringType())).add("times", T.ArrayType(T.LongType()))
    found = with_texts(docs, ["lang", "source"], count_terms, lists).select("lang", "source", F.inline(F.arrays_zip("terms", "times")))
    counted = found.groupBy("lang", "source", F.col("terms").alias("term")).agg(F.sum("times").alias("n"), F.count(F.lit(1)).alias("docs"))
    # One row per term, with the sources that use it.
    kept = counted.groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("n").alias("n"), F.map_from_entries(F.collect_list(F.struct("source", "n"))).alias("by_source")
    )
    kept.where(F.col("docs") >= least_docs).write.parquet(f"{folder}/kept")
    kept = spark.read.parquet(f"{folder}/kept")

    totals = kept.select("lang", F.explode("by_source").alias("source", "n")).groupBy("lang", "source").agg(F.sum("n").alias("n"))
    sources = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
    sizes = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("n_terms"), F.sum("n").alias("n_lang"))
    # One row per language: its sources in order, with their numbers of occurrences.
    langs = sources.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("source", F.coalesce("n", F.lit(0)).alias("total")))).alias("sources"))
    langs.join(sizes, "lang", "left").write.parquet(f"{folder}/langs")
    langs = spark.read.parquet(f"{folder}/langs")

    shares = kept.join(langs, "lang").select(
        "lang", "term", "by_source", "sources", _share(F.col("n"), F.col("n_lang"), F.col("n_terms")).alias("q"),
        F.transform("sources", lambda s: _share(F.coalesce(F.try_element_at("by_source", s["source"]), F.lit(0)), s["total"], F.col("n_terms"))).alias("shares"),
    )
    sums = shares.select("lang", "shares").mapInPandas(_compare_sources, "lang string, i int, j int, value long")
    sums = sums.groupBy("lang", "i", "j").agg(F.sum("value").alias("value"))
    one = langs.select("lang", "sources", F.posexplode("sources").alias("i", "one"))
    both = one.select("lang", "i", "one", F.posexplode("sources").alias("j", "other")).where("i != j")
    pairs = both.join(sums, ["lang", "i", "j"], "left").select(
        "lang", F.col("one.source").alias("source"), F.lit("pair").alias("part"), F.col("other.source").alias("item"),
        F.coalesce("value", F.lit(0)).alias("value"),
    )

    p, q = F.col("p"), F.col("q")
    used = shares.select("lang", "term", "q", "by_source", F.inline(F.arrays_zip(F.col("sources.source").alias("source"), F.col("shares").alias("p"))))
    terms = used.where((p > q) & F.map_contains_key("by_source", F.col("source"))).select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.call_function("div", (p - q) * (p - q), q).alias("value")
    )
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    rank = F.row_number().over(order).alias("rank")
    return pairs.select("*", rank).union(terms.select("*", rank).where(F.col("rank") <= top_terms))
