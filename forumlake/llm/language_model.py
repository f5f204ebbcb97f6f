"""Language-model scores from a log-frequency Bloom filter.

The filter holds each n-gram of one or two words once for every level of its quantised count.
A count is read back by asking for level after level until one is missing, and the counts
give an interpolated, smoothed probability.  The filter grows with its n-grams: it is cut into
parts of bounded size, and each part gets the questions about its own n-grams by a shuffle, one packed
row for each slice of the texts.  The levels of the most frequent n-grams are broadcast instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forumlake.llm.words import ROWS_AT_A_TIME, hash_all_words
from forumlake.session import new_workspace

#: Counts of one level differ by less than this factor.
LEVEL_BASE = 1.5
#: Bytes of training text for each part of the filter.
PART_BYTES = 4 << 20
BITS_PER_KEY = 12
PAIR_WEIGHT = 0.2
#: Words whose exact counts are broadcast at most; the others' counts are joined.
FREQUENT_WORDS = 1 << 19
#: N-grams whose levels are broadcast at most; only the others are looked up.
FREQUENT_NGRAMS = 1 << 20
#: Least level of a pair that may be among them.
FREQUENT_LEVEL = 3
#: Bytes of the texts whose n-grams are looked up together, on average.
SLICE_BYTES = 8 << 20
#: Bytes of text hashed at a time.
HASHED_BYTES = 1 << 20
#: Tokens whose counts a task combines before it passes them on.
TOKENS_AT_A_TIME = 3_000_000

END, START = np.uint64(0x2545F4914F6CDD1C), np.uint64(0x9E6C63D0876A9A62)
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


@dataclass
class Tokens:
    """The tokens of some texts: hashes of the lower-cased words, and one end for each text.

    ``each`` holds every different hash in order, and ``at`` its index for each token; ``text``
    is the number of the token's text.  The last bit of a hash tells words (0) from pairs (1).
    """

    each: np.ndarray
    at: np.ndarray
    text: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes]) -> Tokens:
        words, text = word_tokens(texts)
        each, at = np.unique(words, return_inverse=True)
        return cls(each, at, text)


def word_tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens in order, and the number of the text that each is from."""
    # Hashing takes many times a text's size for a moment, so only some texts are hashed at once.
    ends = np.cumsum([len(x) for x in texts]) // HASHED_BYTES
    starts = np.flatnonzero(np.diff(ends, prepend=-1)).tolist() or [0]
    parts = [_hash_tokens(texts[a:b]) for a, b in zip(starts, [*starts[1:], len(texts)], strict=True)]
    words = np.concatenate([np.zeros(0, np.uint64), *(words for words, _ in parts)])
    return words, np.concatenate([np.zeros(0, np.int64), *(text + a for a, (_, text) in zip(starts, parts, strict=True))])


def _hash_tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    words, text = hash_all_words([x.lower() for x in texts])
    out = np.full(len(words) + len(texts), END)
    out[np.arange(len(words)) + text] = words & ~np.uint64(1)
    return out, np.repeat(np.arange(len(texts)), np.bincount(text, minlength=len(texts)) + 1)


def pairs(words: np.ndarray, before: np.ndarray) -> np.ndarray:
    mixed = (before * _A) ^ (words * _B)
    return (mixed ^ (mixed >> np.uint64(31))) * _A | np.uint64(1)


def _previous(words: np.ndarray) -> np.ndarray:
    before = np.roll(words, 1)
    before[before == END] = START
    return before


def part_of(h: np.ndarray, parts: int) -> np.ndarray:
    """The part of the filter that holds each n-gram."""
    return ((h >> np.uint64(32)) % np.uint64(parts)).astype(np.int32)


def by_part(h: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(order, part, starts)``: an order of the n-grams by part, the parts that occur, and where each starts in it."""
    part = part_of(h, parts)
    order = np.argsort(part, kind="stable")
    each, starts = np.unique(part[order], return_index=True)
    return order, each, starts


def _packed(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    return pa.array([x.tobytes() for x in np.split(values, starts[1:])] if len(starts) else [], pa.binary())


def _unpacked(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def count_ngrams(docs: DataFrame, parts: int) -> DataFrame:
    """``(part, h, n)``: how often each word and each pair of neighbouring words occurs in some of ``docs(text)``.

    A row holds n-grams of one part as packed 64-bit hashes and counts.
    """

    def combine(waiting: list[np.ndarray]) -> pa.RecordBatch:
        words = np.concatenate(waiting)
        found, n = np.unique(np.concatenate([words, pairs(words, _previous(words))]), return_counts=True)
        order, part, starts = by_part(found, parts)
        return pa.RecordBatch.from_arrays([pa.array(part), _packed(found[order], starts), _packed(n[order].astype(np.int64), starts)], names=["part", "h", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_A_TIME):
                texts = batch.column("text").slice(start, ROWS_AT_A_TIME).cast(pa.binary()).to_pylist()
                waiting.append(word_tokens([x or b"" for x in texts])[0])
                size += len(waiting[-1])
                if size >= TOKENS_AT_A_TIME:
                    yield combine(waiting)
                    waiting, size = [], 0
        if waiting:
            yield combine(waiting)

    return docs.select("text").mapInArrow(run, "part int, h binary, n binary")


def _places(h: np.ndarray, level: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit cell of an n-gram's part that holds a level, and the bits set there."""
    x = (h + np.uint64((level + 1) * int(_B) % 2**64)) * _A
    x ^= x >> np.uint64(29)
    x *= _B
    six, one = np.uint64(63), np.uint64(1)
    bits = one << (x & six)
    for shift in (6, 12, 18):
        bits |= one << ((x >> np.uint64(shift)) & six)
    return (x >> np.uint64(32)) % np.uint64(width), bits


def fill_cells(h: np.ndarray, top: np.ndarray) -> np.ndarray:
    """A part of the filter that holds each n-gram at all levels up to its own."""
    cells = np.zeros(max(8, -(-int((top + 1).sum()) * BITS_PER_KEY // 64)), np.uint64)
    for level in range(int(top.max(initial=-1)) + 1):
        cell, bits = _places(h[top >= level], level, len(cells))
        np.bitwise_or.at(cells, cell.astype(np.int64), bits)
    return cells


def read_levels(cells: np.ndarray, h: np.ndarray) -> np.ndarray:
    """The highest level that a part of the filter holds for each n-gram, -1 for none."""
    out, alive, level = np.full(len(h), -1, np.int32), np.arange(len(h)), 0
    while len(alive):
        cell, bits = _places(h[alive], level, len(cells))
        alive = alive[cells[cell.astype(np.int64)] & bits == bits]
        out[alive] = level
        level += 1
    return out


@dataclass
class Levels:
    """What the filter holds of some n-grams, ordered by hash."""

    h: np.ndarray
    level: np.ndarray

    def counts(self, h: np.ndarray, by_level: np.ndarray) -> np.ndarray:
        """The mean count of each n-gram's level, 0 for none."""
        if not len(self.h):
            return np.zeros(len(h))
        place = np.minimum(np.searchsorted(self.h, h), len(self.h) - 1)
        return np.where(self.h[place] == h, by_level[np.minimum(self.level[place], len(by_level) - 1)], 0.0)


@dataclass
class Model:
    """What scoring needs besides the filter.

    ``word_counts`` and ``pair_counts``: the mean count of each level; ``frequent`` and ``frequent_counts``: exact counts of
    the most frequent words, ordered by hash; ``common``: the levels of the most frequent words and pairs.
    """

    word_counts: np.ndarray
    pair_counts: np.ndarray
    frequent: np.ndarray
    frequent_counts: np.ndarray
    common: Levels
    train_tokens: int
    train_words: int
    discount: float
    unseen: float

    def exact_counts(self, each: np.ndarray) -> np.ndarray:
        """Training counts of the most frequent words, 0 for others."""
        if not len(self.frequent):
            return np.zeros(len(each), np.int64)
        place = np.minimum(np.searchsorted(self.frequent, each), len(self.frequent) - 1)
        return np.where(self.frequent[place] == each, self.frequent_counts[place], 0)

    def token_scores(self, found: Tokens, levels: Levels) -> np.ndarray:
        """log10 of each token's probability after the token before it."""
        at, words = found.at, found.each[found.at]
        counts = levels.counts(found.each, self.word_counts)
        alone = np.where(counts > 0, np.maximum(counts - self.discount, 1e-3) / self.train_tokens, self.unseen)
        before = _previous(words)
        texts = counts[np.searchsorted(found.each, END)]  # as many texts start as end
        context = np.where(before == START, texts, np.roll(counts[at], 1))
        seen = levels.counts(pairs(words, before), self.pair_counts)
        after = np.minimum(1.0, seen / np.maximum(context, 1.0))
        return np.log10((1 - PAIR_WEIGHT) * alone[at] + PAIR_WEIGHT * after)


def _fill_part(table: pa.Table) -> pa.Table:
    """The cells of a part, its words and frequent pairs with their counts, and how many n-grams and tokens each level has."""
    h, n = _unpacked(table["h"], np.uint64), _unpacked(table["n"], np.int64)
    order = np.argsort(h)
    h, n = h[order], n[order]
    first = np.flatnonzero(np.append(True, h[1:] != h[:-1]))
    h, n = h[first], np.add.reduceat(n, first)
    is_pair = h & np.uint64(1) == 1
    level = np.maximum(np.floor(np.log(n + 1e-9) / np.log(LEVEL_BASE)), 0).astype(np.int32)
    part = table["part"][0].as_py()
    rows = [{"kind": "cells", "part": part, "cells": fill_cells(h, level).tobytes()}]
    for pair in (False, True):
        types, tokens = np.bincount(level[is_pair == pair]), np.bincount(level[is_pair == pair], n[is_pair == pair])
        rows += [{"kind": "level", "pair": pair, "level": k, "types": int(types[k]), "n": int(tokens[k])} for k in np.flatnonzero(types).tolist()]
    known = ~is_pair | (level >= FREQUENT_LEVEL)
    kind = np.where(is_pair[known], "pair", "word")
    words = pa.table({"kind": kind.tolist(), "h": h[known].view(np.int64), "n": n[known], "level": level[known]})
    return pa.concat_tables([pa.Table.from_pylist(rows, _MODEL), pa.table({f.name: words[f.name].cast(f.type) if f.name in words.column_names else pa.nulls(len(words), f.type) for f in _MODEL}, _MODEL)])


_MODEL = pa.schema(
    [("part", pa.int32()), ("cells", pa.binary()), ("pair", pa.bool_()), ("types", pa.int64()), ("h", pa.int64()), ("n", pa.int64()), ("level", pa.int32()), ("kind", pa.string())]
)


def learn(docs: DataFrame) -> tuple[Model, DataFrame, int, DataFrame]:
    """The model of ``docs(text)``, its filter ``(part, cells)``, the number of parts, and exact counts ``(h, n)`` of less frequent words."""
    spark = docs.sparkSession
    folder = new_workspace(spark, "ngrams")
    parts = 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES
    schema = "part int, cells binary, pair boolean, types long, h long, n long, level int, kind string"
    count_ngrams(docs, parts).groupBy("part").applyInArrow(_fill_part, schema).write.partitionBy("kind").parquet(folder)
    table = spark.read.schema(schema).parquet(folder)
    # One row per level and order: a few hundred at most.
    sizes = table.where("kind = 'level'").groupBy("pair", "level").agg(F.sum("types").alias("types"), F.sum("n").alias("tokens")).toPandas()

    means = {}
    for pair in (False, True):
        some = sizes[(sizes["pair"] == pair)].set_index("level")
        means[pair] = np.ones(int(sizes["level"].max() if len(sizes) else 0) + 1)
        means[pair][some.index] = some["tokens"] / some["types"]
    words = sizes[~sizes["pair"].astype(bool)]
    total, types = int(words["tokens"].sum()), int(words["types"].sum())
    once, twice = (int(words["types"][words["level"] == k].sum()) for k in (0, 1))
    discount = (once + 1) / (once + 2 * twice + 2)
    unseen = (discount * types + 1) / (total + 1)

    exact = table.where("kind = 'word'").select("h", "n", "level")
    frequent = 0
    while words["types"][words["level"] >= frequent].sum() > FREQUENT_WORDS:
        frequent += 1
    top = exact.where(F.col("level") >= frequent).select("h", "n").toArrow()
    h, n = top["h"].to_numpy().view(np.uint64), top["n"].to_numpy()
    order = np.argsort(h)
    lowest = FREQUENT_LEVEL
    while sizes["types"][sizes["level"] >= lowest].sum() > FREQUENT_NGRAMS:
        lowest += 1
    often = table.where(F.col("kind").isin("word", "pair") & (F.col("level") >= lowest)).select("h", "level").toArrow()
    common, level = often["h"].to_numpy().view(np.uint64), often["level"].to_numpy()
    by_hash = np.argsort(common)
    common = Levels(common[by_hash], level[by_hash])
    model = Model(means[False], means[True], h[order], n[order], common, total, types, discount, float(unseen))
    return model, table.where("kind = 'cells'").select("part", "cells"), parts, exact.where(F.col("level") < frequent).select("h", "n")


def questions(words: np.ndarray, common: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(h, part, starts)``: the different n-grams of some tokens that aren't ``common``, by part, and where each part starts."""
    h = np.unique(np.concatenate([words, pairs(words, _previous(words))]))
    if len(common):
        h = h[common[np.minimum(np.searchsorted(common, h), len(common) - 1)] != h]
    order, part, starts = by_part(h, parts)
    return h[order], part, starts


def look_up(texts: DataFrame, cells: DataFrame, parts: int, common: Broadcast) -> DataFrame:
    """``(slice, part, levels)``: the level that the filter holds of each of the ``questions`` of a slice of
    ``texts(slice, text)``, packed in their order, -1 for none."""

    def ask(rows: pa.Table) -> pa.Table:
        h, part, starts = questions(word_tokens(_texts(rows))[0], common.value, parts)
        return pa.table({"slice": pa.repeat(rows["slice"][0], len(part)), "part": part, "h": _packed(h, starts)})

    def answer(asked: pa.Table, part: pa.Table) -> pa.Table:
        h = _unpacked(asked["h"], np.uint64)
        level = np.full(len(h), -1, np.int8)
        if len(part):
            level = read_levels(np.frombuffer(part["cells"][0].as_py(), np.uint64), h).astype(np.int8)
        sizes = [len(x) // 8 for x in asked["h"].to_pylist()]
        return pa.table({"slice": asked["slice"], "part": asked["part"], "levels": _packed(level, np.cumsum([0, *sizes[:-1]]) if sizes else np.zeros(0, int))})

    asked = texts.groupBy("slice").applyInArrow(ask, "slice long, part int, h binary")
    return asked.groupBy("part").cogroup(cells.groupBy("part")).applyInArrow(answer, "slice long, part int, levels binary")


def _texts(rows: pa.Table) -> list[bytes]:
    return [x or b"" for x in rows["text"].cast(pa.binary()).to_pylist()]


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """Scores of every row of ``docs(doc_id, text)`` by a model of the rows that ``held_out`` doesn't mark.

    ``n_tokens``: words and the end; ``n_known``: those seen in training; ``train_tokens``: tokens
    learned from; ``base_score``: log10 probability under exact single-word counts plus one;
    ``score``: log10 probability under the model.  A null text is empty and has its end only.  A
    null ``held_out`` counts as false.  Repeated rows are scored alike; no documents give no rows;
    if every row is held out, nothing is known.
    """
    spark = docs.sparkSession
    marked = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    model, cells, parts, others = learn(marked.where("not held_out"))
    shared, common = (spark.sparkContext.broadcast(x) for x in (model, model.common.h))
    folder = new_workspace(spark, "scores")
    schema = T.StructType(
        [
            marked.schema["doc_id"], marked.schema["held_out"], T.StructField("row", T.LongType()), T.StructField("h", T.LongType()),
            T.StructField("times", T.LongType()), T.StructField("known", T.LongType()),
            T.StructField("logs", T.DoubleType()), T.StructField("score", T.DoubleType()),
        ]
    )

    def work(part: pa.Table, answers: pa.Table) -> pa.Table:
        """A row of sums for each text, and a row for each of its words that isn't among the frequent ones."""
        m, texts = shared.value, _texts(part)
        found, n = Tokens.of(texts), len(texts)
        asked = questions(found.each[found.at], common.value, parts)[0]
        level = _unpacked(answers.sort_by("part")["levels"], np.int8)
        h, level = np.concatenate([m.common.h, asked[level >= 0]]), np.concatenate([m.common.level, level[level >= 0]])
        order = np.argsort(h)
        exact = m.exact_counts(found.each)
        known, logs = exact[found.at] > 0, np.log10(exact + 1.0)[found.at]
        sums = [np.bincount(found.text, x, n) for x in (np.ones(len(known)), known, logs, m.token_scores(found, Levels(h[order], level[order])))]
        width = len(found.each)
        rare, times = np.unique(found.text[~known] * width + found.at[~known], return_counts=True)
        owner = np.concatenate([np.arange(n), rare // width])
        none = np.zeros(len(rare))
        hashes = pa.array(np.concatenate([np.zeros(n, np.int64), found.each[rare % width].view(np.int64)]), mask=np.arange(len(owner)) < n)
        take = pa.array(owner)
        columns = [
            *(part[x].take(take) for x in ("doc_id", "held_out")), (part["slice"][0].as_py() << 32) + owner, hashes,
            np.concatenate([sums[0], times]).astype(np.int64), np.concatenate([sums[1], none]).astype(np.int64),
            np.concatenate([sums[2], none]), np.concatenate([sums[3], none]),
        ]
        return pa.table(columns, schema.names)

    slices = 1 + (marked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // SLICE_BYTES
    texts = marked.withColumn("slice", F.pmod(F.xxhash64("doc_id", "text"), F.lit(slices)))
    levels = look_up(texts, cells, parts, common)
    texts.groupBy("slice").cogroup(levels.groupBy("slice")).applyInArrow(work, schema).write.parquet(f"{folder}/sums")
    sums = spark.read.parquet(f"{folder}/sums")
    rare = sums.where("h is not null").select("row", "h", "times").join(others, "h")
    joined = rare.select("row", F.col("times").alias("known"), (F.col("times") * F.log10(F.col("n") + 1)).alias("logs"))
    looked_up = joined.groupBy("row").agg(F.sum("known").alias("more_known"), F.sum("logs").alias("more_logs"))
    every = F.log10(F.lit(float(model.train_tokens + model.train_words + 1)))
    return sums.where("h is null").join(looked_up, "row", "left").select(
        "doc_id", "held_out", F.col("times").alias("n_tokens"), (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) - F.col("times") * every).alias("base_score"), "score",
    )
