"""Text to fixed-length model input with built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PAD_ID = 0
START_ID = 1
# Hashed word ids occupy 2 .. vocab_size - 1.
DEFAULT_VOCAB = 30522
DEFAULT_LENGTH = 128


def word_pieces(text: Column) -> Column:
    """Lower-cased words and single punctuation marks, in text order."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{N}']+|[^\s\p{L}\p{N}]"), 0)


def token_ids(text: Column, length: int = DEFAULT_LENGTH, vocab_size: int = DEFAULT_VOCAB) -> Column:
    """A start id, then hashed word ids, cut or padded with ``PAD_ID`` to ``length``."""
    hashed = F.transform(word_pieces(text), lambda w: (F.pmod(F.xxhash64(w), F.lit(vocab_size - 2)) + 2).cast("int"))
    ids = F.slice(F.concat(F.array(F.lit(START_ID)), hashed), 1, length)
    return F.concat(ids, F.array_repeat(F.lit(PAD_ID), F.lit(length) - F.size(ids)))


def attention_mask(ids: Column) -> Column:
    """1 for real tokens, 0 for padding."""
    return F.transform(ids, lambda i: F.when(i == PAD_ID, 0).otherwise(1))
