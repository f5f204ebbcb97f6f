"""Byte-level BPE encoding and decoding as a tree reduction.

A text is cut in halves down to short leaves, which are encoded alone.  Two neighbours are
joined by encoding a window around their boundary again, grown until the tokens outside it
are certain: either the split pattern always ends a match there, or, within one long match,
the tokens at the window's edges stand next to each other in their own encoding.  The work grows
in proportion to the text, also for texts without any space.
"""

from __future__ import annotations

import base64
import hashlib
import os
from functools import cached_property, lru_cache

import numpy as np
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forumlake.llm.words import with_texts

#: The pattern whose matches are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Places where a match always ends, whatever surrounds them: after a letter or digit run, and before white space.
CERTAIN_END = regex.compile(r"(?<=\p{L})(?=[^\p{L}])|(?<=\p{N})(?=[^\p{N}])|(?<=\S)(?=\s)")
LEAF_CHARS = 1024
LEAF_BYTES = 256
LEAF_IDS = 4096


class TreeEncoder:
    """Encodes with the ranks of a ``.tiktoken`` file, given as its bytes; without special tokens."""

    def __init__(self, ranks: bytes):
        self.ranks = ranks

    def __getstate__(self):
        return {"ranks": self.ranks}

    @cached_property
    def leaf(self) -> tiktoken.Encoding:
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, self.ranks.splitlines()) if token}
        return tiktoken.Encoding("byte-bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})

    def encode(self, text: str) -> list[int]:
        return self._encode(text, 0, len(text))

    def decode(self, ids: list[int]) -> bytes:
        """The bytes of the ids, concatenated up the tree."""
        if len(ids) <= LEAF_IDS:
            return self.leaf.decode_bytes(ids)
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])

    def _encode(self, text: str, start: int, end: int) -> list[int]:
        if end - start <= LEAF_CHARS:
            return self.leaf.encode_ordinary(text[start:end])
        middle = (start + end) // 2
        left, right = self._certain_before(text, start, middle), self._certain_after(text, middle, end)
        if right - left > LEAF_CHARS:  # a run without any certain end: its matches are cut by bytes
            run = [x for match in regex.findall(SPLIT_PATTERN, text[left:right]) for x in self._encode_match(match.encode())]
            return self._encode(text, start, left) + run + self._encode(text, right, end)
        first, second = self._encode(text, start, middle), self._encode(text, middle, end)
        if left == middle or right == middle:
            return first + second
        dropped = len(self.leaf.encode_ordinary(text[left:middle]))
        replaced = len(self.leaf.encode_ordinary(text[middle:right]))
        return first[: len(first) - dropped] + self.leaf.encode_ordinary(text[left:right]) + second[replaced:]

    @staticmethod
    def _certain_before(text: str, start: int, at: int) -> int:
        reach = 16
        while at - reach > start:
            found = [m.start() for m in CERTAIN_END.finditer(text, at - reach, at + 1)]
            if found and found[-1] > at - reach:
                return min(found[-1], at)
            reach *= 4
        found = [m.start() for m in CERTAIN_END.finditer(text, start, at + 1) if start < m.start() <= at]
        return found[-1] if found else start

    @staticmethod
    def _certain_after(text: str, at: int, end: int) -> int:
        found = CERTAIN_END.search(text, at, end)
        return found.start() if found else end

    @lru_cache(maxsize=100_000)
    def _stand_together(self, left: int, right: int) -> bool:
        pair = self.leaf.decode_single_token_bytes(left) + self.leaf.decode_single_token_bytes(right)
        return self._bytes(pair) == [left, right]

    def _bytes(self, piece: bytes) -> list[int]:
        return self.leaf._encode_single_piece(piece)

    def _encode_match(self, piece: bytes) -> list[int]:
        """One match of the split pattern.  A sequence is its encoding exactly if all neighbours stand together."""
        if len(piece) <= LEAF_BYTES:
            return self._bytes(piece)
        middle = len(piece) // 2
        left, right = self._encode_match(piece[:middle]), self._encode_match(piece[middle:])
        reach = 0
        while True:
            a, b = max(0, len(left) - reach), min(reach, len(right))
            window = self._bytes(self.decode(left[a:] + right[:b])) if reach else []
            joined = [*left[:a][-1:], *window, *right[b:][:1]]
            whole = a == 0 and b == len(right)
            if whole or all(self._stand_together(*edge) for edge in (joined[:2], joined[-2:])):
                return left[:a] + window + right[b:]
            reach = max(1, 2 * reach)


def load_ranks(path: str) -> bytes:
    """The rank file ``path``, or the file of byte-level ranks in the folder ``path``."""
    with open(os.path.join(path, "byte_bpe_50k.tiktoken") if os.path.isdir(path) else path, "rb") as file:
        return file.read()


def encode_documents(docs: DataFrame, ranks: bytes, keep: list[str] | None = None) -> DataFrame:
    """The ``keep`` columns (by default doc_id) of every row of ``docs``, and ``token_ids``.

    Whole texts are encoded.  Null and empty texts have no ids; no documents give no rows.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(TreeEncoder(ranks))  # the rank file: under 1 MB

    def work(texts: list[bytes]) -> dict:
        tree = encoder.value
        return {"token_ids": [np.array(tree.encode(x.decode("utf-8", "replace")), np.int32) for x in texts]}

    return with_texts(docs, keep or ["doc_id"], work, T.StructType([T.StructField("token_ids", T.ArrayType(T.IntegerType()))]))


def digest_round_trip(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """``(doc_id, n_tokens, ids_sha256, decoded_sha256)``: digests of the ids as little-endian unsigned
    32-bit integers, and of the bytes they decode to."""
    encoder = encoded.sparkSession.sparkContext.broadcast(TreeEncoder(ranks))

    @F.pandas_udf("ids string, decoded string")
    def digests(ids):
        import pandas as pd

        tree = encoder.value
        return pd.DataFrame(
            {
                "ids": [hashlib.sha256(np.asarray(x, "<u4").tobytes()).hexdigest() for x in ids],
                "decoded": [hashlib.sha256(tree.decode(np.asarray(x).tolist())).hexdigest() for x in ids],
            }
        )

    both = encoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), digests("token_ids").alias("d"))
    return both.select("doc_id", "n_tokens", F.col("d.ids").alias("ids_sha256"), F.col("d.decoded").alias("decoded_sha256"))
