"""Looking words up in a table that is part of the query itself."""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def lookup_table(entries: Mapping[str, list[float]]) -> Callable[[Column], Column]:
    """A function from a word column to the word's numbers, or null for other words.

    The words are dealt to short lists by their CRC-32.  The whole table is one literal, which Spark reads while
    planning, so a lookup inside ``transform`` costs the same for any number of words.  Meant for thousands of them.
    """
    size = 1 << max(4, (2 * len(entries)).bit_length())
    lists: list[list[dict]] = [[] for _ in range(size)]
    for word, numbers in entries.items():
        lists[zlib.crc32(word.encode()) % size].append({"word": word, "numbers": numbers})
    table = F.from_json(F.lit(json.dumps(lists, ensure_ascii=False)), "array<array<struct<word:string,numbers:array<double>>>>")

    def look_up(word: Column) -> Column:
        same = F.filter(F.get(table, (F.crc32(word.cast("binary")) % size).cast("int")), lambda entry: entry["word"] == word)
        return F.get(same, F.lit(0))["numbers"]

    return look_up
