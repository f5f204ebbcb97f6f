"""Statistics of a text that quality rules and classifiers look at."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from forumlake.llm.words import hash_words, with_texts

SPACES = b" \t\n\x0b\x0c\r"
#: Characters that mark tables, markup and junk rather than prose.
SYMBOLS = b"#*$%&|<>"
UPPER = bytes(range(65, 91))
DIGITS = b"0123456789"
STOPS = b".!?"
#: Length in words of the windows looked for twice in a text.
WINDOW = 8
_STEP = np.uint64(0x9E3779B97F4A7C15)

#: n_words: words; word_chars: code points in words; n_symbols: characters of SYMBOLS; n_dup_lines: lines
#: with a word that equal an earlier line; n_repeat_words: words in windows found twice or more;
#: n_distinct_words: different words, in lower case; n_lines: lines with a word; n_upper, n_digits,
#: n_exclaim, n_stops: A-Z, 0-9, exclamation marks, and words that end a sentence.
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_distinct_words", "n_lines",
              "n_upper", "n_digits", "n_exclaim", "n_stops"]


def words_in_repeats(hashes: np.ndarray, window: int = WINDOW) -> int:
    """Words that lie in a window of consecutive words that occurs at least twice."""
    n = len(hashes) - window + 1
    if n < 2:
        return 0
    rolled = np.zeros(n, np.uint64)
    for k in range(window):
        rolled = rolled * _STEP + hashes[k : k + n]
    ordered = np.sort(rolled)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    edges = np.zeros(len(hashes) + 1, np.int64)
    starts = np.flatnonzero(np.isin(rolled, twice))
    edges[starts] += 1
    np.add.at(edges, starts + window, -1)
    return int((np.cumsum(edges)[:-1] > 0).sum())


def _count(text: bytes, chars: bytes) -> int:
    return len(text) - len(text.translate(None, chars))


def text_statistics(text: bytes) -> tuple[int, ...]:
    """The values of STATISTICS for one text."""
    words = text.split()
    lines = [x for x in text.split(b"\n") if x and not x.isspace()]
    continued = 0 if text.isascii() else int((np.frombuffer(text, np.uint8) & 0xC0 == 0x80).sum())
    return (
        len(words),
        len(text) - continued - _count(text, SPACES),
        _count(text, SYMBOLS),
        len(lines) - len(set(lines)),
        words_in_repeats(hash_words(words)),
        len(set(text.lower().split())),
        len(lines),
        _count(text, UPPER),
        _count(text, DIGITS),
        text.count(b"!"),
        sum(text.count(bytes([a, b])) for a in STOPS for b in SPACES) + text.endswith((b".", b"!", b"?")),
    )


def with_statistics(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The ``keep`` columns of every row and ``_stats``, an array in the order of STATISTICS; a null text has none of anything."""

    def work(texts: list[bytes]) -> dict:
        return {"_stats": [text_statistics(x) for x in texts]}

    return with_texts(docs, keep, work, T.StructType([T.StructField("_stats", T.ArrayType(T.LongType()))]))
