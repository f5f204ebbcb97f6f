"""Each operator against a brute-force version, a round trip or held-out rows, and on odd input.

All texts, vectors and chats here are made up for the tests.
"""

import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import tiktoken
from pyspark.sql import functions as F
from forumlake.llm import byte_bpe, chat_trees, components, embedding_links, language_model, line_dedup
from forumlake.llm import mixing, quality_classifier, quality_rules, simhash, toxicity
from forumlake.llm.statistics import STATISTICS, text_statistics

DOCS = "doc_id long, text string, lang string, source string, n_chars long, fp string, words string, component string"
LABELS = "doc_id long, label int"
WORDS = "the quick brown fox jumps over a lazy dog while many small birds sing from tall green trees near our old house".split()


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(n))


def docs_of(spark, texts, first=0):
    """Documents with extra columns named as the operators' own, filled with other things."""
    rows = [(first + i, t, "en", "ab"[i % 2], len(t or ""), "x", None, "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty and blank texts, a repeated row, a null id, a very long text, and nulls everywhere."""
    long = "word " * 60_000 + "x" * 40_000
    texts = [None, "", " \n\t", "One line of text that is long enough.", "Ünïcode ‘quotes’ 日本語 \U0001f600\n\nend", long]
    docs = docs_of(spark, texts)
    nothing = spark.createDataFrame([(None,) * 8, (None, "A text without an id, long enough to count.", *[None] * 6)], DOCS)
    return docs.union(docs.where("doc_id = 3")).union(nothing)


def roots(n, pairs):
    parent = list(range(n))

    def find(x):
        return x if parent[x] == x else find(parent[x])

    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return [find(i) for i in range(n)]


def test_components_of_random_graphs(spark):
    rng = random.Random(2)
    pairs = [(rng.randrange(120), rng.randrange(120)) for _ in range(90)] + [(200 + i, 201 + i) for i in range(40)]
    got = dict(components.connected_components(spark.createDataFrame(pairs, "x long, y long")).collect())
    want = roots(300, pairs)
    assert got == {i: want[i] for i in {x for a, b in pairs if a != b for x in (a, b)}}
    assert components.connected_components(spark.createDataFrame([], "x long, y long")).count() == 0


def test_embeddings_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_links, "BLOCK_ROWS", 40)  # so that blocks are dealt out
    rng = np.random.default_rng(1)
    base = rng.normal(size=(60, 16))
    x = np.concatenate([base, base[:20] + rng.normal(size=(20, 16)) * 0.05, base[:1] + rng.normal(size=(60, 16)) * 0.05, base[:3]])
    label = [i % 2 if i < 60 else i % 20 % 2 if i < 80 else 0 for i in range(len(x))]
    rows = [(i, v.tolist(), k) for i, (v, k) in enumerate(zip(x, label, strict=True))]
    bad = [None, [], [0.0] * 16, [float("nan")] * 16, [None, *[1.0] * 15], [float("inf")] * 16]
    rows += [(1000 + i, v, 0) for i, v in enumerate(bad)] + [(2000, x[0].tolist(), None), (2001, x[0].tolist(), None)]
    got = embedding_links.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), 0.93, 16, 8)
    got = {r["vec_id"]: r for r in got.collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (np.array(label)[:, None] == label) & ~np.eye(len(x), dtype=bool)
    assert len(got) == len(rows)
    assert all(got[i]["n_links"] == 0 and got[i]["component_id"] == i and got[i]["kept"] for i in got if i >= 1000)
    found = [got[i]["n_links"] for i in range(len(x))]
    assert all(a <= b for a, b in zip(found, near.sum(axis=1), strict=True)) and sum(found) >= 0.95 * near.sum()
    same = roots(len(x), zip(*np.nonzero(near), strict=True))
    assert np.mean([got[i]["component_id"] == same[i] for i in range(len(x))]) > 0.95


def test_groups_count_rows_as_often_as_they_are_compared(spark):
    entries = spark.createDataFrame([(9000, 9), (1000, 1)], "n long, chunks int")
    assert embedding_links.number_of_groups(entries, 1000) == 82
    assert embedding_links.number_of_groups(entries.limit(0), 1000) == 1


def test_fingerprints_to_look_up_are_not_broadcast(spark, tmp_path):
    spark.range(2000).select(F.xxhash64("id").alias("fp")).write.parquet(str(tmp_path / "prints"))
    pairs = simhash.close_pairs(spark.read.parquet(str(tmp_path / "prints")), 4)
    assert "BroadcastHashJoin" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_simhash_matches_brute_force(spark, odd):
    rng = random.Random(4)
    texts = [sentence(rng, 60) for _ in range(80)]
    texts += [t + " one more word" for t in texts[:30]] + texts[:5] + ["", None]
    prints = [simhash.fingerprint((t or "").encode(), 4) for t in texts]
    pairs = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 4]
    assert len(pairs) > 10
    got = {r["doc_id"]: r for r in simhash.near_duplicates(docs_of(spark, texts), 4, 4).collect()}
    assert [got[i]["component_id"] for i in range(len(texts))] == roots(len(texts), pairs)
    assert [int(got[i]["fingerprint"], 16) for i in range(len(texts))] == prints
    rows = simhash.near_duplicates(odd).collect()
    assert len(rows) == odd.count() and all(r["kept"] and r["component_id"] is None for r in rows if r["doc_id"] is None)
    assert simhash.near_duplicates(odd.limit(0)).count() == 0


def test_every_plan_finds_every_close_pair():
    rng = random.Random(5)
    sample = np.array([rng.getrandbits(64) for _ in range(300)], np.uint64)
    for rows in (10, 10**6, 10**11):
        plan = simhash.plan_search(sample, rows, 4)
        for _ in range(300):
            a, b = rng.getrandbits(64), 0
            b = a ^ sum(1 << i for i in rng.sample(range(64), rng.randint(0, 4)))
            assert any(((a ^ b) & mask) in set(flips.tolist()) for mask, flips in plan)


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_edit_distance_and_lookups_lose_no_pair():
    rng = random.Random(6)
    for _ in range(4000):
        most = rng.randrange(4)
        a, b = ("".join(rng.choice("abé") for _ in range(rng.randint(most + 1, 12))) for _ in range(2))
        if rng.random() < 0.7:
            b = a[: rng.randrange(len(a))] + rng.choice(["", "a", "bb"]) + a[rng.randrange(len(a)) :]
        near = distance(a, b) <= most
        assert line_dedup.within_edits(a, b, most) == near
        if near and min(len(a), len(b)) > most:
            keys = [{(n, i, t[s : s + size]) for n, i, s, size in line_dedup.probes(len(t), most)} for t in (a, b)]
            assert keys[0] & keys[1]


def test_repeated_lines_go_but_the_first_stays(spark, odd, monkeypatch):
    monkeypatch.setattr(line_dedup, "BLOCK_LINES", 3)
    shared = "This made-up line stands in many of the documents."
    edits = [shared, shared.replace("many", "man"), shared + "!", "X" + shared, shared.replace("line", "lime"), shared]
    texts = [f"Own text number {i} of this test, {'abcdefgh'[i] * 9}.\n{e}\n- a\n- a" for i, e in enumerate(edits)] + [shared]
    got = {r["doc_id"]: r for r in line_dedup.remove_repeated_lines(docs_of(spark, texts)).collect()}
    assert got[0]["text"] == texts[0] and got[6]["text"] == "" and got[6]["words"] is None
    for i in range(1, 6):
        assert got[i]["text"] == texts[i].replace(edits[i] + "\n", "") and got[i]["n_removed_lines"] == 1
    kept = line_dedup.remove_repeated_lines(odd)
    assert kept.columns[:-1] == odd.columns and kept.count() == odd.count()
    assert [r["text"] for r in kept.where("doc_id = 3").collect()] == ["One line of text that is long enough."] * 2
    assert line_dedup.remove_repeated_lines(odd.limit(0)).count() == 0


def test_lines_with_a_few_other_words_are_repeats(spark):
    rng = random.Random(12)
    for n in [*range(10, 45), 60, 90, 130, 260]:
        for _ in range(12):  # every pair within the limit shares a key
            a = [f"w{rng.randrange(10**6)}" for _ in range(n)]
            b, step = list(a), n // (n // 10 + 1)
            for i in range(n // 10):
                at = min((i + 1) * step + rng.randrange(2), len(b) - 1)
                b[at : at + 1] = rng.choice([["x"], ["x"], [], [b[at], "x"]])
            if distance(a, b) <= min(len(a), len(b)) // 10:
                keys, line = line_dedup.phrase_keys(*line_dedup._words([" ".join(x).encode() for x in (a, b)]), 2)
                assert set(keys[line == 0]) & set(keys[line == 1])
    first = [sentence(rng, n) for n in (10, 25, 200)] + ["".join(chr(0x4E00 + rng.randrange(5000)) for _ in range(60))]
    near = [first[0].replace(first[0].split()[4], "hippopotamus"), "Well " + first[1], first[2].replace("the", "these"), first[3][:20] + "日本語" + first[3][23:]]
    other = " ".join(["another"] * 4 + first[1].split()[4:])
    got = line_dedup.remove_repeated_lines(docs_of(spark, [*first, *near, other])).orderBy("doc_id").collect()
    assert [r["text"] for r in got] == [*first, "", "", "", "", other]


def test_keys_of_lines_are_sent_in_few_bytes_and_none_is_lost():
    rng = random.Random(5)
    common = [sentence(rng, n) for n in (8, 30, 70)]
    slices = [["\n".join([sentence(rng, 12), *rng.sample(common, 2)]).encode() for _ in range(4)] for _ in range(3)]
    owners = {}
    for texts in slices:
        for key, line in zip(*(x.tolist() for x in line_dedup._keys(2)(texts))):
            owners.setdefault(key, set()).add(line >> 24)
    dealt = [pd.DataFrame(dict(zip(["part", "keys", "lines"], line_dedup._dealt_keys(2, 7)(None, texts)))) for texts in slices]
    sent = sum(map(len, [x for rows in dealt for name in ("keys", "lines") for x in rows[name]]))
    assert sent == 10 * sum(len(line_dedup._keys(2)(texts)[0]) for texts in slices)
    found = pd.concat([line_dedup._shared_keys(rows) for _, rows in pd.concat(dealt).groupby("part")])
    got = sorted(sorted(x) for x in found.groupby("key")["line"].agg(list))
    assert got == sorted(sorted(x) for x in owners.values() if len(x) > 1)
    assert (found["n"] == found.groupby("key")["line"].transform("size")).all()


def test_near_copies_are_compared_in_one_block_however_many_keys_they_share():
    rng = random.Random(9)
    line = sentence(rng, 60).split()
    copies = [" ".join([*line[:i], "other", *line[i + 1 :]]) for i in range(0, 60, 6)]
    dealt = pd.DataFrame(dict(zip(["part", "keys", "lines"], line_dedup._dealt_keys(2, 1)(None, ["\n".join(copies).encode()]))))
    keys, blocks = line_dedup._shared_keys(dealt), line_dedup._shared_blocks(dealt)
    assert len(blocks) < len(keys) / 2 and not blocks.duplicated().any()
    together = {frozenset(x) for x in blocks.groupby("block")["sent"].agg(list)}
    assert all(any(set(x) <= block for block in together) for x in keys.groupby("key")["line"].agg(list))
    assert set(blocks["block"]) == set(keys.groupby("key")["line"].min())


def test_many_edits_are_counted_as_exactly_as_few():
    rng = random.Random(10)
    for _ in range(300):
        a = [rng.randrange(40) for _ in range(rng.randint(20, 60))]
        b = list(a)
        for _ in range(rng.randrange(30)):
            at = rng.randrange(len(b))
            b[at : at + rng.randrange(2)] = [rng.randrange(40)] * rng.randrange(1, 2)
        edits = distance(a, b)
        assert [line_dedup.within_edits(a, b, most) for most in (edits - 1, edits, edits + 9) if most >= 0] == [False, True, True][-3 if edits else -2 :]


def test_short_lines_go_with_the_lines_around_them(spark):
    a, b, own = "The first made-up line of some length.", "Another line, which is as long as that.", "Nobody else has written this sentence."
    texts = [f"{a}\nYes.\n{b}\nNo.", f"{a}\nYes.\n{b}\n\nNo.", f"{own}\n{a}\nYes.\n{b}\nNo.", f"{a}\nNew.\n{b}", "No.\nYes.", "No.\nMaybe."]
    got = line_dedup.remove_repeated_lines(docs_of(spark, texts)).orderBy("doc_id").collect()
    assert [r["text"] for r in got] == [texts[0], "", f"{own}\nNo.", "New.", "", texts[5]]
    assert [r["n_removed_lines"] for r in got] == [0, 5, 3, 2, 2, 0]


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.load_ranks(os.environ["TOKENIZER_DIR"])


def test_tree_encoding_equals_plain_encoding(spark, odd, ranks, monkeypatch):
    tree = byte_bpe.TreeEncoder(ranks)
    plain: tiktoken.Encoding = tree.leaf
    rng = random.Random(7)
    for chars, size in ((1, 1), (3, 2), (16, 8), (1024, 256)):
        monkeypatch.setattr(byte_bpe, "LEAF_CHARS", chars)
        monkeypatch.setattr(byte_bpe, "LEAF_BYTES", size)
        for _ in range(700):
            some = rng.choice(["ab ", "aeinrst' \n", "'srelvdtm  \t\n1é", "é12 !'-=", "   \n\ta", "aaa", "日本語 a1", "́e \U0001f600x"])
            text = "".join(rng.choice(some) for _ in range(rng.randint(0, 120)))
            assert tree.encode(text) == plain.encode_ordinary(text)
    digests = byte_bpe.digest_round_trip(byte_bpe.encode_documents(odd, ranks), ranks).where("doc_id is not null").collect()
    texts = {r["doc_id"]: (r["text"] or "").encode() for r in odd.collect() if r["doc_id"] is not None}
    assert len(digests) == 7 and all(r["decoded_sha256"] == hashlib.sha256(texts[r["doc_id"]]).hexdigest() for r in digests)
    assert byte_bpe.encode_documents(odd.limit(0), ranks).count() == 0


def test_language_model_base_is_exact_and_model_is_better(spark, odd, monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", 20)  # so that most words are joined
    rng = random.Random(8)
    texts = [sentence(rng, 40) for _ in range(30)] * 2
    docs = docs_of(spark, texts + texts[:10] + [None, "Zebra zebra", ""])
    got = {r["doc_id"]: r for r in language_model.score_documents(docs, F.col("doc_id") >= 60).collect()}
    counts = Counter(w for t in texts for w in [*t.lower().split(), None])
    total = sum(counts.values())
    for r in docs.collect():
        tokens = [*(r["text"] or "").lower().split(), None]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens)
        row = got[r["doc_id"]]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(tokens), sum(w in counts for w in tokens), total)
        assert row["base_score"] == pytest.approx(base) and row["score"] <= 0
    assert sum(got[i]["score"] for i in range(60, 70)) > sum(got[i]["base_score"] for i in range(60, 70))
    assert language_model.score_documents(odd, F.lit(False)).count() == odd.count()
    assert language_model.score_documents(odd, F.lit(True)).where("n_known = 0").count() == odd.count()
    assert language_model.score_documents(odd.limit(0), F.lit(False)).count() == 0


def test_count_filter_grows_with_its_ngrams(spark, monkeypatch):
    monkeypatch.setattr(language_model, "PART_BYTES", 1000)
    rng = random.Random(13)
    docs = docs_of(spark, [sentence(rng, 60) for _ in range(60)]).withColumn("slice", F.col("doc_id") % 3)
    model, cells, parts, _ = language_model.learn(docs)
    assert parts > 20 and cells.count() == parts
    words = language_model.word_tokens([r["text"].encode() for r in docs.collect()])[0]
    ngrams = np.concatenate([words, language_model.pairs(words, language_model._previous(words))]).view(np.int64)
    least = {h: math.floor(math.log(n + 1e-9, 1.5)) for h, n in Counter(ngrams.tolist()).items()}
    common = model.common.h
    found = dict(zip(common.view(np.int64).tolist(), model.common.level.tolist(), strict=True))
    assert 0 < len(found) < len(least) and all(found[h] == least[h] for h in found)
    rows = language_model.look_up(docs, cells, parts, spark.sparkContext.broadcast(common)).orderBy("part").collect()
    for name in range(3):
        tokens = language_model.word_tokens([r["text"].encode() for r in docs.where(F.col("slice") == name).collect()])[0]
        asked = language_model.questions(tokens, common, parts)[0].view(np.int64).tolist()
        found |= zip(asked, np.frombuffer(b"".join(r["levels"] for r in rows if r["slice"] == name), np.int8).tolist(), strict=True)
    assert found.keys() == least.keys() and all(found[h] >= least[h] for h in least)
    assert np.mean([found[h] == least[h] for h in least]) > 0.9


def test_scores_equal_a_direct_computation(spark, monkeypatch):
    monkeypatch.setattr(language_model, "BITS_PER_KEY", 60)  # so that the filter is never wrong
    monkeypatch.setattr(language_model, "SLICE_BYTES", 3000)
    rng = random.Random(14)
    texts = [" ".join(rng.choice(WORDS[: rng.randint(3, 20)]) for _ in range(30)) for _ in range(60)] + ["unheard words", ""]
    got = {r["doc_id"]: r["score"] for r in language_model.score_documents(docs_of(spark, texts), F.col("doc_id") >= 40).collect()}
    lines = [[None, *t.split(), "</s>"] for t in texts]
    words = Counter(w for x in lines[:40] for w in x[1:])
    pairs = Counter(p for x in lines[:40] for p in zip(x, x[1:], strict=False))

    def rounded(counts):
        """Each count as the mean of its level."""
        level = {k: math.floor(math.log(n + 1e-9, 1.5)) for k, n in counts.items()}
        return {k: np.mean([counts[x] for x in counts if level[x] == level[k]]) for k in counts}, level

    (alone, levels), (beside, _) = rounded(words), rounded(pairs)
    total, (once, twice) = sum(words.values()), [list(levels.values()).count(k) for k in (0, 1)]
    discount = (once + 1) / (once + 2 * twice + 2)
    for i, line in enumerate(lines):
        score = 0
        for a, b in zip(line, line[1:], strict=False):
            single = max(alone[b] - discount, 1e-3) / total if b in alone else (discount * len(words) + 1) / (total + 1)
            after = min(1, beside.get((a, b), 0) / max(alone.get("</s>" if a is None else a, 0), 1))
            score += math.log10(0.8 * single + 0.2 * after)
        assert got[i] == pytest.approx(score)


def test_word_pairs_seen_once_count(spark):
    docs = docs_of(spark, ["red fish swim", "blue birds sing", "red fish", "red birds"])
    got = {r["doc_id"]: r for r in language_model.score_documents(docs, F.col("doc_id") >= 2).collect()}
    assert got[2]["base_score"] == pytest.approx(got[3]["base_score"]) and got[2]["score"] > got[3]["score"] + 0.1


def labelled_texts(spark, spoil):
    rng = random.Random(9)
    texts = [sentence(rng, rng.randint(30, 90)).capitalize() + "." for _ in range(300)]
    texts = [spoil(t, rng) if i % 3 == 0 else t for i, t in enumerate(texts)]
    labels = spark.createDataFrame([(i, int(i % 3 != 0)) for i in range(200)], LABELS)
    return docs_of(spark, texts), labels


def test_quality_models_on_held_out_rows(spark, odd):
    docs, labels = labelled_texts(spark, lambda t, rng: rng.choice([t.replace(" ", "## "), t.upper(), (t[:30] + " ") * 20]))
    scores = dict(quality_classifier.score_quality(docs, labels, ["doc_id"]).collect())
    assert np.mean([(scores[i] >= 0.7) == (i % 3 != 0) for i in range(200, 300)]) > 0.95
    verdicts = {r["doc_id"]: r for r in quality_rules.judge(docs, labels).collect()}
    assert np.mean([verdicts[i]["kept"] == (i % 3 != 0) for i in range(200, 300)]) > 0.95
    good = quality_classifier.good_documents(docs, labels)
    assert good.columns == docs.columns and 180 < good.count() < 220
    none = labels.limit(0)
    for some, marks in ((odd, labels), (odd, none), (docs, none)):
        assert quality_classifier.score_quality(some, marks, ["doc_id"]).where("score between 0 and 1").count() == some.count()
        assert quality_rules.judge(some, marks).where("kept is not null").count() == some.count()
    assert quality_classifier.score_quality(odd.limit(0), labels, ["doc_id"]).count() == 0


def test_statistics_of_a_text():
    text = "a b c d e f g h\na b c d e f g h\nÉ #1! x\n\n \n".encode()
    got = dict(zip(STATISTICS, text_statistics(text), strict=True))
    assert (got["n_words"], got["word_chars"], got["n_symbols"], got["n_dup_lines"], got["n_repeat_words"]) == (19, 21, 1, 1, 16)


def test_toxicity_on_held_out_rows(spark, odd):
    docs, labels = labelled_texts(spark, lambda t, rng: t.replace(" ", rng.choice([" grumblebug ", " snarkwort "]), 2))  # made-up insults
    labels = labels.withColumn("label", 1 - F.col("label"))
    scores = dict(toxicity.score_toxicity(docs, labels).collect())
    assert np.mean([(scores[i] >= 0.7) == (i % 3 == 0) for i in range(200, 300)]) > 0.97
    for marks in (labels, labels.limit(0)):
        assert toxicity.score_toxicity(odd, marks).where("score between 0 and 1").count() == odd.count()
    assert toxicity.score_toxicity(odd.limit(0), labels).count() == 0


def test_mixture_meets_its_weights(spark, odd):
    rng = random.Random(10)
    docs = docs_of(spark, [sentence(rng, 10) for _ in range(4000)]).withColumn("source", F.expr("case when doc_id % 10 < 7 then 'a' when doc_id % 10 < 9 then 'b' end"))
    tokens = np.array([28_000.0, 8000.0, 4000.0])
    plan = mixing.plan_mixture(docs, most_passes=1.5)
    mixed = mixing.mix(docs, plan)
    power = mixing.solve_power(tokens, 1.5, None, None)
    want = mixing.weights(tokens, power)
    assert mixed.select("doc_id").distinct().count() == 4000 and mixing.passes(tokens, power, None).max() == pytest.approx(1.5)
    for part in (mixed, mixed.where("mix_position < 0.25")):
        sizes = {r["source"]: r["count"] for r in part.groupBy("source").count().collect()}
        got = np.array([sizes["a"], sizes["b"], sizes[None]]) / sum(sizes.values())
        assert np.abs(got - want).max() < 0.03
    small = mixing.mix(docs, mixing.plan_mixture(docs, None, entropy=0.9, budget_tokens=20_000.0))
    assert small.count() == pytest.approx(2000, rel=0.01)
    assert mixing.mix(odd, mixing.plan_mixture(odd)).select("text").distinct().count() == odd.select("text").distinct().count()
    assert mixing.mix(odd.limit(0), mixing.plan_mixture(odd.limit(0))).count() == 0


def test_reply_trees_format_and_read_back(spark):
    hard = "\\+ \\- <|end|> </s>[INST] ok [/INST] <|e<|end|>\\ \n<|turn|>"
    rows = [
        (1, 1, None, "user", hard, 0.0, "x"), (1, 2, 1, "assistant", "poor", 0.1, "x"), (1, 3, 1, "assistant", hard, 0.9, "x"),
        (1, 4, 3, "user", None, 0.5, "x"), (1, 5, 4, "assistant", "\\", 0.5, "x"), (2, 1, None, None, "", None, None),
        (3, 1, 2, "user", "ring", 1.0, None), (3, 2, 1, "user", "ring", 1.0, None), (3, 3, 2, "user", "below", 1.0, None),
    ]
    rows += [(4, i, i - 1 if i else None, "user", str(i), 0.0, None) for i in range(70)]
    trees = spark.createDataFrame(rows, "tree long, node int, parent int, role string, text string, score double, leaf string")
    chats = chat_trees.format_trees(trees, most_paths=2)
    both = chats.select("*", chat_trees.read_back(F.col("formatted")).alias("said"), chat_trees.learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned"))
    got = {(r["tree"], r["rank"]): r for r in both.collect()}
    assert set(got) == {(1, 1), (1, 2), (2, 1), (4, 1)}
    assert [tuple(x) for x in got[1, 1]["said"]] == [("user", hard), ("assistant", hard), ("user", ""), ("assistant", "\\")]
    assert got[1, 1]["learned"] == hard + "\\" and got[1, 2]["learned"] == "poor"
    assert [x["text"] for x in got[4, 1]["said"]] == [str(i) for i in range(70)]
    assert chat_trees.format_trees(trees.limit(0)).count() == 0
