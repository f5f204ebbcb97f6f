"""Sequence numbers and reply depths against brute-force versions."""

import random

from pyspark.sql import functions as F

from forumlake.operators.sequence import number_rows
from forumlake.operators.threads import thread_depth, thread_stats, top_level_comments
from forumlake.schemas import COMMENT_SCHEMA


def test_number_rows_matches_a_plain_sort(spark):
    rnd = random.Random(7)
    rows = [(f"{i:05d}", rnd.choice(["a", "b", "c"]), rnd.choice([None, 1, 2, 3])) for i in range(500)]
    df = spark.createDataFrame(rows, "oid string, grp string, t int").repartition(5)
    numbered = number_rows(df, [F.col("t").asc_nulls_last(), F.col("oid").asc()], group="grp", partitions=7)
    got = {r["oid"]: r["seq"] for r in numbered.collect()}
    for g in "abc":
        members = sorted((r for r in rows if r[1] == g), key=lambda r: (r[2] is None, r[2] or 0, r[0]))
        for pos, r in enumerate(members, start=1):
            assert got[r[0]] == pos
    whole = {r["oid"]: r["seq"] for r in number_rows(df, [F.col("oid").asc()]).collect()}
    assert whole == {r[0]: i for i, r in enumerate(sorted(rows), start=1)}


def _comments(spark, edges):
    # Reply trees built here are made up for the test.
    base = {name: None for name in COMMENT_SCHEMA.names}
    rows = [dict(base, id=i, parent_id=p, link_id="t3_P", author_fullname=f"t2_{i[-1]}") for i, p in edges]
    return spark.createDataFrame(rows, COMMENT_SCHEMA)


def _brute_depth(edges):
    parent = dict(edges)
    out = {}
    for node in parent:
        seen, depth, cur = set(), 0, node
        while True:
            p = parent[cur]
            depth += 1
            if p is None or not (p.startswith("t1_") or p.startswith("t3_")):
                out[node] = None
                break
            if p.startswith("t3_"):
                out[node] = depth
                break
            nxt = p[3:]
            if nxt not in parent or nxt in seen:
                out[node] = None
                break
            seen.add(cur)
            cur = nxt
    return out


def test_depths_match_brute_force(spark):
    edges = [("c0", "t3_P")] + [(f"c{i}", f"t1_c{i-1}") for i in range(1, 70)]
    edges += [("x1", "t1_x2"), ("x2", "t1_x1"), ("x3", "t1_x1")]  # a loop and a tail into it
    edges += [("d1", "t1_t3_P"), ("d2", "t2_zz"), ("d3", None), ("d4", "t1_missing"), ("d5", "t1_d4")]
    edges += [("s1", "t1_s1")]
    got = {r["comment_key"]: r["depth"] for r in thread_depth(_comments(spark, edges)).collect()}
    assert got == _brute_depth(edges)
    stats = thread_stats(_comments(spark, edges)).first()
    assert stats["comments"] == len(edges) and stats["top_level"] == 1 and stats["max_depth"] == 70


def test_top_level_reply_counts(spark):
    edges = [("a", "t3_P"), ("b", "t3_P"), ("a1", "t1_a"), ("a2", "t1_a"), ("a11", "t1_a1")]
    got = {r["comment_id"]: r["replies"] for r in top_level_comments(_comments(spark, edges)).collect()}
    assert got == {"a": 2, "b": 0}
