"""Removing lines that repeat, exactly or up to a few edits, across all documents.

Two lines are similar if at most ``max_edits`` characters differ, or at most one word in ten.

Short lines within ``max_edits`` edits share one of ``max_edits + 1`` segments: each is indexed by
its segments and looks up the substrings that a partner's segments could equal, given both
lengths.  Lines with one edited word in ten share a run of unedited words, and in each run of that
length both choose the same phrase as a key.  Candidates are verified with a banded bit-parallel
edit distance, over characters or over words.
"""

from __future__ import annotations

from math import isqrt

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forumlake.llm.components import connected_components
from forumlake.llm.embedding_links import number_of_groups
from forumlake.llm.words import from_texts
from forumlake.session import new_workspace

#: Shorter lines (list marks, brackets, single words) repeat by nature: they only go with the lines around them.
LEAST_CHARS = 20
MAX_EDITS = 2
#: One edited word is allowed for so many words of the shorter line.
WORDS_AN_EDIT = 10
#: Words in a phrase that serves as a key.
PHRASE = 5
#: Ids sent to every task at most (8 bytes each); more are joined by a shuffle.
BROADCAST_IDS = 2_000_000
#: Lines that share a segment are compared in blocks of about this many.
BLOCK_LINES = 1000
#: Lines in a small block.
FEW_LINES = 64
SEED = 42  # of Spark's xxhash64
#: Keys are dealt into parts that a task sorts in memory: for each part so many characters of text, about 4 million keys.
PART_CHARS = 48_000_000
LEAST_PARTS = 256
#: Bytes of a key or line that are sent on.  Lines that only seem to share them are told apart by their text later.
SENT_BYTES = 5
#: First two bytes of characters of scripts written without spaces (Thai, Lao, Burmese, Khmer, kana, Han) in UTF-8: each is a word.
_UNSPACED = np.zeros(1 << 16, bool)
for _first, _second in [(0xE0, range(0xB8, 0xBC)), (0xE1, (0x80, 0x81, 0x9E, 0x9F)), *((x, range(0x80, 0xC0)) for x in range(0xE3, 0xEA))]:
    _UNSPACED[[_first << 8 | x for x in _second]] = True
#: A random number for each byte, zero for white space.
_BYTES = np.random.default_rng(17).integers(1, 2**64, 256, np.uint64)
_BYTES[list(b" \t\n\x0b\x0c\r")] = 0
_BASE = 0x9E3779B97F4A7C15
#: Words of a line are counted by the upper 7 bits of their hashes.
BAGS = 128


def segments(length: int, max_edits: int) -> list[tuple[int, int]]:
    """``(start, size)`` of the segments of a line: as equal as possible, the longer ones last."""
    size, longer = divmod(length, max_edits + 1)
    out, start = [], 0
    for i in range(max_edits + 1):
        own = size + (i > max_edits - longer)
        out.append((start, own))
        start += own
    return out


def probes(length: int, max_edits: int) -> list[tuple[int, int, int, int]]:
    """``(partner's length, segment, start, size)`` of the substrings to look up.

    The partner is as long or shorter.  Segment i is only looked for where the edits before and
    after it can still sum to ``max_edits``.
    """
    out = []
    for other in range(max(0, length - max_edits), length + 1):
        gap = length - other
        for i, (start, size) in enumerate(segments(other, max_edits)):
            first = max(0, start - i, start + gap - (max_edits - i))
            last = min(length - size, start + i, start + gap + (max_edits - i))
            out.extend((other, i, at, size) for at in range(first, last + 1))
    return out


def _shared_start(a: str, b: str) -> int:
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    return low


def _within_few_edits(a: str, b: str, most: int) -> bool:
    """As ``within_edits`` for ``a`` not shorter than ``b``: how far each diagonal of the distance table gets with 0, 1, 2... edits."""
    n, m, middle = len(a), len(b), most + 1
    gap = n - m
    reached = [-2 - n] * (2 * most + 3)
    reached[middle] = -1
    for edits in range(most + 1):
        left = most - edits
        before = reached.copy()
        for d in range(max(-edits, gap - left), min(edits, gap + left) + 1):
            k = middle + d
            i = before[k] if before[k] > before[k - 1] else before[k - 1]
            i = i + 1 if i >= before[k + 1] else before[k + 1]
            i = min(i, n, m + d)
            j = i - d
            while i < n and j < m and a[i] == b[j]:
                i += 1
                j += 1
            if i == n and j == m:
                return True
            reached[k] = i
    return False


def within_edits(a: str, b: str, most: int) -> bool:
    """Whether two strings are at most ``most`` insertions, deletions and replacements apart.

    A few edits are tried first.  For more, each column of the distance table is one integer of ``2 * most + 1`` bits
    around the diagonal.
    """
    if len(a) < len(b):
        a, b = b, a
    gap = len(a) - len(b)
    if gap > most:
        return False
    start = _shared_start(a, b)
    a, b = a[start:], b[start:]
    few = min(most, isqrt(4 * len(a)))
    if _within_few_edits(a, b, few):
        return True
    if few == most:
        return False
    where: dict[str, int] = {}
    for i, c in enumerate(a[:most]):
        where[c] = where.get(c, 0) | 1 << i
    band = (1 << (2 * most + 1)) - 1
    rising, falling, distance = band & (band << most), 0, gap
    for j, c in enumerate(b):
        if j + most < len(a):
            where[a[j + most]] = where.get(a[j + most], 0) | 1 << (j + most)
        equal = where.get(c, 0)
        equal = (equal >> (j - most) if j >= most else equal << (most - j)) & band
        same = ((((equal & rising) + rising) ^ rising) | equal | falling) & band
        up = falling | (band & ~(same | rising))
        down = same & rising
        rising = (down | (band & ~((same >> 1) | up))) & band
        falling = (same >> 1) & up
        distance += not same >> (most + gap) & 1
        if distance > most:
            return False
    return True


def _shared_run(words: int) -> int:
    """Words that a line of so many words has in a row with every similar line that isn't longer."""
    shortest = max(WORDS_AN_EDIT, words - words // WORDS_AN_EDIT)
    return min(-(-(n - n // WORDS_AN_EDIT) // (n // WORDS_AN_EDIT + 1)) for n in range(shortest, max(words, shortest) + 1))


#: Phrases in a row of which one becomes a key, by the number of words; all longer lines are as the last.
_WINDOWS = np.array([_shared_run(n) - PHRASE + 1 for n in range(20 * WORDS_AN_EDIT)])


def _powers(base: int, n: int, step: int = 4096) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``base`` up to ``step``, and those of ``base**step`` that it takes to reach n in all."""
    return np.cumprod(np.full(step, base, np.uint64)), np.cumprod(np.full(n // step + 1, pow(base, step, 2**64), np.uint64))


def _words(lines: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all lines, and the number of the line that each is from."""
    data = np.frombuffer(b"\n".join([*lines, b"", b""]), np.uint8)
    values = _BYTES[data]
    start = values != 0
    start[1:] &= ~start[:-1]
    high = np.flatnonzero(data >= 0xE0)
    if len(high):
        high = high[_UNSPACED[data[high].astype(np.int64) << 8 | data[high + 1]] & (data[np.minimum(high + 2, len(data) - 1)] >> 6 == 2)]
        start[high] = True
        start[high + 3] = values[high + 3] != 0
    first = np.flatnonzero(start)
    if not len(first):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    # A word's hash is a polynomial of its bytes, divided by the power at which the word begins.
    few, many = _powers(_BASE, len(data))
    values *= np.multiply.outer(many, few).ravel()[: len(data)]
    few, many = _powers(pow(_BASE, -1, 2**64), len(data))
    hashes = np.add.reduceat(values, first) * few[first % len(few)] * many[first // len(few)]
    hashes = (hashes ^ hashes >> np.uint64(32)) * np.uint64(0xBF58476D1CE4E5B9)
    ends = np.cumsum([len(x) + 1 for x in lines])
    return hashes ^ hashes >> np.uint64(29), np.repeat(np.arange(len(lines)), np.diff(np.searchsorted(first, ends), prepend=0))


def phrase_keys(words: np.ndarray, line: np.ndarray, lines: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of lines of WORDS_AN_EDIT words or more, and each key's line: the least phrase of every window.

    A key holds for lines of about one length; a line near the next class of lengths has the keys of both.
    """
    if len(words) < PHRASE:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    phrases = np.zeros(len(words) - PHRASE + 1, np.uint64)
    for i in range(PHRASE):
        phrases = (phrases ^ words[i : i + len(phrases)]) * np.uint64(0x9E3779B97F4A7C15)
        phrases ^= phrases >> np.uint64(31)
    length = np.bincount(line, minlength=lines)
    window = np.where(length < WORDS_AN_EDIT, 0, _WINDOWS[np.minimum(length, len(_WINDOWS) - 1)])[line]
    keys, owners, least = [], [], phrases
    for size in range(1, int(_WINDOWS.max()) + 1):
        if size > 1:
            least = np.minimum(least[:-1], phrases[size - 1 :])
        n = len(least)
        if not n:
            break
        at = np.flatnonzero((window[:n] == size) & (line[:n] == line[size + PHRASE - 2 :][:n]))
        at = at[np.append(True, (least[at[1:]] != least[at[:-1]]) | (line[at[1:]] != line[at[:-1]]))[: len(at)]]
        keys.append(least[at])
        owners.append(line[at])
    key, owner = np.concatenate(keys), np.concatenate(owners)
    own, longest = (np.floor(np.log(np.maximum(n, 1)) / np.log(1.5)).astype(np.uint64)[owner] for n in (length, length + length // WORDS_AN_EDIT))
    both = own != longest
    classes = np.concatenate([own, longest[both]]) * np.uint64(0xC2B2AE3D27D4EB4F)
    return np.concatenate([key, key[both]]) ^ classes, np.concatenate([owner, owner[both]])


def _pack(values: np.ndarray) -> np.ndarray:
    """The upper SENT_BYTES bytes of each 64-bit number."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 8 - SENT_BYTES :]


def _unpack(sent: pd.Series) -> np.ndarray:
    packed = np.frombuffer(b"".join(sent), np.uint8).reshape(-1, SENT_BYTES)
    out = np.zeros((len(packed), 8), np.uint8)
    out[:, :SENT_BYTES] = packed
    return out.view("<i8").ravel()


def _keys(max_edits: int):
    """Keys of every line, and the hash of each key's line; similar lines share a key."""
    places: dict[int, list] = {}
    # An edited character changes two words at most, so from here on the words alone find all similar lines.
    enough = 2 * max_edits * WORDS_AN_EDIT + max_edits

    def work(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        lines = [x for x in {x for text in texts for x in text.split(b"\n")} if is_long(x)]
        names = np.array([xxhash.xxh64_intdigest(x, SEED) for x in lines], np.uint64)
        words, at = _words(lines)
        by_phrase, owner = phrase_keys(words, at, len(lines))
        keys, owners, digest = [], [], xxhash.xxh3_64_intdigest
        few = np.flatnonzero(np.bincount(at, minlength=len(lines)) < enough)
        for k in few.tolist():
            chars = lines[k] if lines[k].isascii() else lines[k].decode("utf-8", "replace")
            length = len(chars)
            if length not in places:
                if len(places) > 20_000:
                    places.clear()
                places[length] = [(start, start + size, other * 8 + i) for other, i, start, size in probes(length, max_edits)]
            if isinstance(chars, bytes):
                keys += [digest(chars[start:end], seed) for start, end, seed in places[length]]
            else:
                keys += [digest(chars[start:end].encode("utf-8", "replace"), seed) for start, end, seed in places[length]]
            owners.append(len(places[length]))
        owners = np.repeat(few, np.array(owners, np.int64))
        return np.concatenate([np.array(keys, np.uint64), by_phrase]), names[np.concatenate([owners, owner])]

    return work


def _dealt_keys(max_edits: int, parts: int):
    """The keys of a slice of texts and their lines, packed into one row for each part."""
    find = _keys(max_edits)

    def work(_: pa.RecordBatch, texts: list[bytes]) -> list:
        keys, lines = find(texts)
        part = (keys % np.uint64(parts)).astype(np.int32)
        order = np.argsort(part, kind="stable")
        ends = np.cumsum(np.bincount(part, minlength=parts)) * SENT_BYTES
        used = np.flatnonzero(np.diff(ends, prepend=0))
        packed = [_pack(x[order]).tobytes() for x in (keys, lines)]
        starts = np.append(0, ends)[used]
        return [used.astype(np.int32), *([x[a:b] for a, b in zip(starts.tolist(), ends[used].tolist())] for x in packed)]

    return work


def _shared_keys(rows: pd.DataFrame) -> pd.DataFrame:
    """The keys of one part that several lines have, with each of the lines, their number and the least of them."""
    key, line = _unpack(rows["keys"]), _unpack(rows["lines"])
    order = np.argsort(key)
    again = np.diff(key[order]) == 0
    order = order[np.append(again, False) | np.append(False, again)] if len(key) else order
    order = order[np.lexsort((line[order], key[order]))]
    key, line = key[order], line[order]
    new = np.append(True, (np.diff(key) != 0) | (np.diff(line) != 0))[: len(key)]
    key, line = key[new], line[new]
    first = np.flatnonzero(np.append(True, np.diff(key) != 0)[: len(key)])
    n = np.diff(first, append=len(key))
    out = pd.DataFrame({"key": key << 23 | int(rows["part"].iloc[0]), "line": line, "n": np.repeat(n, n), "least": np.repeat(line[first], n)})
    return out[out["n"] > 1]


def _shared_blocks(rows: pd.DataFrame) -> pd.DataFrame:
    """The lines of one part to compare with each other.

    Near copies share many keys, so keys with the same least line make one block.
    """
    found = _shared_keys(rows)
    return pd.DataFrame({"block": found["least"], "sent": found["line"]}).drop_duplicates()


def is_long(line: bytes) -> bool:
    return len(line) >= LEAST_CHARS and (line.isascii() or len(line.decode("utf-8", "replace")) >= LEAST_CHARS)


class Block:
    """Lines to compare with each other."""

    def __init__(self, texts: list[str], max_edits: int):
        self.texts, self.max_edits = texts, max_edits
        words, line = _words([x.encode("utf-8", "replace") for x in texts])
        self.n_words = np.bincount(line, minlength=len(texts))
        self.n_chars = np.array([len(x) for x in texts])
        self.words = np.split(words, np.cumsum(self.n_words)[:-1])
        bag = (words >> np.uint64(57)).astype(np.int64)
        self.bags = np.minimum(np.bincount(line * BAGS + bag, minlength=len(texts) * BAGS), 255).reshape(-1, BAGS).astype(np.uint8)

    def candidates(self, i: int | np.ndarray, others: np.ndarray) -> np.ndarray:
        """Marks those of ``others`` whose lengths and words, in any order, don't rule out that they are similar to line i.

        ``i`` is one line for all of them or one for each.
        """
        i = np.broadcast_to(i, others.shape)
        more_words = np.abs(self.n_words[others] - self.n_words[i])
        edits = np.minimum(self.n_words[others], self.n_words[i]) // WORDS_AN_EDIT
        about_as_long = np.abs(self.n_chars[others] - self.n_chars[i]) <= self.max_edits
        out = (more_words <= edits) | about_as_long
        at = np.flatnonzero(out)
        a, b = self.bags[others[at]], self.bags[i[at]]
        differ = (np.maximum(a, b) - np.minimum(a, b)).sum(axis=1, dtype=np.int64)
        out[at] = (differ + more_words[at] <= 2 * edits[at]) | (about_as_long[at] & (differ <= 4 * self.max_edits))
        return out

    def similar(self, i: int, j: int) -> bool:
        edits = int(min(self.n_words[i], self.n_words[j])) // WORDS_AN_EDIT
        if edits and within_edits(self.words[i].tolist(), self.words[j].tolist(), edits):
            return True
        return within_edits(self.texts[i], self.texts[j], self.max_edits)


def _link_blocks(max_edits: int):
    """Pairs that connect the similar lines of each block.

    Lines that hang together already aren't compared again.
    """

    def work(rows: pd.DataFrame) -> pd.DataFrame:
        names, first, line = np.unique(rows["line"].to_numpy(), return_index=True, return_inverse=True)
        lines = Block(rows["chars"].iloc[first].to_list(), max_edits)
        blocks, chunk, found = rows[["block", "lo", "hi"]].to_numpy(np.int64), rows["chunk"].to_numpy(), []
        order = np.lexsort((line, *blocks.T))
        blocks, chunk, line = blocks[order], chunk[order], line[order]
        starts = np.flatnonzero(np.append(True, (np.diff(blocks, axis=0) != 0).any(axis=1))[: len(blocks)])
        sizes = np.diff(starts, append=len(blocks))

        # All pairs of the small blocks at once: each line with those before it in its block.
        before = np.arange(len(blocks)) - np.repeat(starts, sizes)
        before[np.repeat(sizes > FEW_LINES, sizes)] = 0
        later = np.repeat(np.arange(len(blocks)), before)
        earlier = later - 1 - (np.arange(len(later)) - np.repeat(np.cumsum(before) - before, before))
        met = (blocks[later, 1] == blocks[later, 2]) | (chunk[later] != chunk[earlier])
        later, earlier = line[later[met]], line[earlier[met]]
        near = lines.candidates(later, earlier)
        group = list(range(len(names)))
        for i, j in zip(later[near].tolist(), earlier[near].tolist()):
            of_i, of_j = _root(group, i), _root(group, j)
            if of_i != of_j and lines.similar(i, j):
                found.append((names[i], names[j]))
                group[of_i] = of_j

        for start, size in zip(starts[sizes > FEW_LINES].tolist(), sizes[sizes > FEW_LINES].tolist()):
            own, chunks = line[start : start + size], chunk[start : start + size]
            together = np.array([_root(group, i) for i in own.tolist()])
            for i in range(1, size):
                apart = np.flatnonzero(together[:i] != together[i])
                if blocks[start, 1] != blocks[start, 2]:
                    apart = apart[chunks[apart] != chunks[i]]
                for j in apart[lines.candidates(own[i], own[apart])]:
                    if together[j] != together[i] and lines.similar(own[i], own[j]):
                        found.append((names[own[i]], names[own[j]]))
                        group[together[i]] = int(together[j])
                        together[together == together[i]] = together[j]
        return pd.DataFrame(found, columns=["a", "b"], dtype=np.int64)

    return work


def _root(group: list[int], i: int) -> int:
    while group[i] != i:
        group[i] = i = group[group[i]]
    return i


def similar_lines(docs: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """``(a, b)``: hashes of similar lines of ``docs(text)``, enough of them to connect all lines that are
    linked by such steps."""
    if max_edits > 7:
        raise ValueError("at most 7 edits")
    spark = docs.sparkSession
    folder = new_workspace(spark, "lines")
    parts = max(LEAST_PARTS, (docs.agg(F.sum(F.length("text"))).first()[0] or 0) // PART_CHARS)
    schema = T.StructType([T.StructField("part", T.IntegerType()), T.StructField("keys", T.BinaryType()), T.StructField("lines", T.BinaryType())])
    dealt = from_texts(docs, [], _dealt_keys(max_edits, parts), schema)
    dealt.groupBy("part").applyInPandas(_shared_blocks, "block long, sent long").write.parquet(f"{folder}/shared")
    spark.read.parquet(f"{folder}/shared").distinct().write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")

    # Few blocks have more than BLOCK_LINES lines; these are compared chunk by chunk.
    large = members.groupBy("block").count().where(F.col("count") > BLOCK_LINES)
    large = large.select("block", F.ceil(F.col("count") / BLOCK_LINES).cast("int").alias("chunks"))
    wanted = members.select("sent").distinct()
    if wanted.count() <= BROADCAST_IDS:
        wanted = F.broadcast(wanted)
    members = members.join(F.broadcast(large), "block", "left").withColumn("chunks", F.coalesce("chunks", F.lit(1)))
    members = members.withColumn("chunk", F.pmod(F.hash("sent"), F.col("chunks")))
    lines = docs.select(F.explode(F.split("text", "\n")).alias("chars")).select(F.xxhash64("chars").alias("line"), "chars")
    lines = lines.withColumn("sent", F.shiftrightunsigned("line", 64 - 8 * SENT_BYTES))
    lines = lines.join(wanted, "sent", "left_semi").dropDuplicates(["line"])
    blocks = members.join(lines, "sent").select("*", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("other")).select(
        "block", "line", "chars", "chunk", F.least("chunk", "other").alias("lo"), F.greatest("chunk", "other").alias("hi")
    )
    groups = number_of_groups(members.select(F.lit(1).alias("n"), "chunks"), BLOCK_LINES)
    group = F.pmod(F.xxhash64("block", "lo", "hi"), F.lit(groups))
    return blocks.groupBy(group.alias("g")).applyInPandas(lambda _, rows: _link_blocks(max_edits)(rows), "a long, b long")


def _all_lines(docs: DataFrame) -> DataFrame:
    """A row for each line of ``docs(doc_id, t, text)`` that isn't empty.

    ``number`` counts the long lines up to this one, ``n_long`` those of the text and ``n_lines``
    all of its rows.
    """
    names = ["place", "number", "n_long", "n_lines"]
    fields = [docs.schema["doc_id"], docs.schema["t"], T.StructField("line", T.LongType()), T.StructField("long", T.BooleanType())]
    schema = T.StructType([*fields, *(T.StructField(x, T.IntegerType()) for x in names)])

    def work(part: pa.RecordBatch, texts: list[bytes]) -> list:
        owner, line, long, counts = [], [], [], []
        for k, text in enumerate(texts):
            found = [(place, x, is_long(x)) for place, x in enumerate(text.split(b"\n")) if x]
            n_long, number = sum(x[2] for x in found), 0
            for place, x, own in found:
                number += own
                owner.append(k)
                line.append(xxhash.xxh64_intdigest(x, SEED))
                long.append(own)
                counts.append((place, number, n_long, len(found)))
        take = pa.array(owner, pa.int64())
        columns = np.array(counts, np.int32).reshape(-1, len(names)).T
        return [part.column("doc_id").take(take), part.column("t").take(take), np.array(line, np.uint64).view(np.int64), long, *columns]

    return from_texts(docs, ["doc_id", "t"], work, schema)


def _later(some: DataFrame, lines: DataFrame) -> DataFrame:
    """Those of ``some`` of the ``lines(group, at, ...)`` that aren't the first of their group."""
    first = lines.groupBy("group").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    return some.join(first.where(~F.col("first").eqNullSafe(F.col("last"))), "group").where(~F.col("at").eqNullSafe(F.col("first")))


def remove_repeated_lines(docs: DataFrame, max_edits: int = MAX_EDITS, removed: str = "n_removed_lines") -> DataFrame:
    """Every row of ``docs``, its ``text`` without lines that an earlier line already says, and their number.

    Lines of at least LEAST_CHARS characters belong together if they are equal or linked by steps
    of at most ``max_edits`` edited characters or one edited word in WORDS_AN_EDIT; the one that comes first by doc_id and place stays.  Shorter
    lines are repeats if they are equal to an earlier one, and go if the long lines before and
    after them go, or if every line of the text is a repeat.  No row is dropped: a text made of
    repeated lines only becomes empty.  Null and empty texts stay as they
    are, rows with a null doc_id come first, and repeated rows are treated as one document.
    """
    spark = docs.sparkSession
    folder = new_workspace(spark, "repeated-lines")
    connected_components(similar_lines(docs, max_edits)).write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")

    text = F.xxhash64("text")
    rows = _all_lines(docs.select("doc_id", text.alias("t"), "text"))
    grouped = rows.join(classes, rows["line"] == classes["node"], "left").select(
        "long", F.coalesce("component", "line").alias("group"), F.struct("doc_id", "t", "place").alias("at"), "number", "n_long", "n_lines"
    )
    grouped.write.partitionBy("long").parquet(f"{folder}/lines")
    lines = spark.read.schema(grouped.schema).parquet(f"{folder}/lines")
    long, short = lines.where("long"), lines.where("not long")
    document = [F.col("at.doc_id").alias("_id"), F.col("at.t").alias("_t")]
    _later(long, long).select(*document, "at.place", "number", "n_lines").write.parquet(f"{folder}/long")
    long = spark.read.parquet(f"{folder}/long")

    around = long.groupBy("_id", "_t").agg(F.collect_set("number").alias("numbers"))
    beside = short.join(around, F.col("at.doc_id").eqNullSafe(F.col("_id")) & (F.col("at.t") == F.col("_t")), "left").drop("_id", "_t")
    between = F.coalesce(F.array_contains("numbers", F.col("number")) & F.array_contains("numbers", F.col("number") + 1), F.lit(False))
    beside = beside.withColumn("goes", between).where(F.col("goes") | (F.coalesce(F.size("numbers"), F.lit(0)) == F.col("n_long")))
    short = _later(beside, short).select(*document, "at.place", "n_lines", "goes")
    repeats = long.select("_id", "_t", "place", "n_lines", F.lit(True).alias("goes")).union(short)
    gone = repeats.groupBy("_id", "_t").agg(
        F.collect_set(F.when(F.col("goes"), F.col("place"))).alias("_gone"),
        (F.size(F.collect_set("place")) == F.max("n_lines")).alias("_all"),
    ).where("_all or size(_gone) > 0")

    joined = docs.join(gone, docs["doc_id"].eqNullSafe(F.col("_id")) & (text == F.col("_t")), "left")
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("_gone", i)), "\n")
    new_text = F.when(F.col("_gone").isNull(), F.col("text")).when(F.col("_all"), F.lit("")).otherwise(kept)
    number = F.when(F.col("_all"), F.size(F.split("text", "\n"))).otherwise(F.size("_gone"))
    columns = [new_text.alias("text") if c == "text" else docs[c] for c in docs.columns]
    return joined.select(*columns, F.when(F.col("_gone").isNull(), 0).otherwise(number).cast("long").alias(removed))
