"""Reading texts inside tasks: Arrow batches in, words out.

A word is a run of bytes other than the six ASCII white-space characters, which is what
``bytes.split()`` returns; lower-casing touches the letters A-Z only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: Texts handled at a time within a task, which bounds the copies a task holds.
ROWS_AT_A_TIME = 1000


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_A_TIME):
            part = batch.slice(start, ROWS_AT_A_TIME)
            yield part, [x or b"" for x in part.column("text").cast(pa.binary()).to_pylist()]


def _batch(columns: list, schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [x if isinstance(x, pa.Array) else pa.array(x, f.type) for x, f in zip(columns, schema, strict=True)], schema=schema
    )


def with_texts(docs: DataFrame, keep: list[str], work: Callable[[list[bytes]], dict], added: T.StructType) -> DataFrame:
    """The ``keep`` columns of every row, and those that ``work`` derives from the texts.

    ``work`` gets texts as UTF-8 bytes (a null text is empty) and returns one value for each text
    by column name.
    """
    kept = [docs.schema[x] for x in keep]
    schema = T.StructType([*kept, *added.fields])
    target = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in _slices(batches):
            out = work(texts)
            yield _batch([*(part.column(x) for x in keep), *(out[x] for x in added.names)], target)

    return docs.select(*dict.fromkeys([*keep, "text"])).mapInArrow(run, schema)


def from_texts(docs: DataFrame, keep: list[str], work: Callable[[pa.RecordBatch, list[bytes]], list], schema: T.StructType) -> DataFrame:
    """Any number of rows from each slice of texts: ``work`` gets the slice and its texts and returns the columns."""
    target = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in _slices(batches):
            yield _batch(work(part, texts), target)

    return docs.select(*dict.fromkeys([*keep, "text"])).mapInArrow(run, schema)


def hash_words(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


_SPACE = np.zeros(256, bool)
_SPACE[list(b" \t\n\x0b\x0c\r")] = True
#: A random number for each byte at each of 64 places in a word; a word's hash is their sum.
_BYTE_VALUES = np.random.default_rng(11).integers(0, 2**64, (64, 256), np.uint64)


def hash_all_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hashes of the words of all texts, and the number of the text that each is from."""
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    at = np.flatnonzero(~_SPACE[data])
    if not len(at):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    first = np.flatnonzero(np.diff(at, prepend=-2) > 1)
    place = np.arange(len(at)) - np.repeat(first, np.diff(first, append=len(at)))
    values = _BYTE_VALUES.ravel()[(place & 63) << 8 | data[at]]
    if place.max() > 63:  # later stretches of a long word count by other factors
        values *= (place >> 6).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C16) + np.uint64(1)
    ends = np.cumsum([len(x) + 1 for x in texts])
    return np.add.reduceat(values, first), np.searchsorted(ends, at[first], side="right")
