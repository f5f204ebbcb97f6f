"""State merges, dump trimming, staging and replay against exact or brute-force versions."""

import json

from pyspark.sql import functions as F

from forumlake.plans import ingest
from forumlake.schemas import COMMENT_COLUMNS, POST_COLUMNS
from forumlake.sources import staging
from forumlake.sources.dumps import bulk_load, trim_dump
from forumlake.sources.state import merge_latest, read_state
from tests.compare import rows_of_spark


def test_state_is_the_same_for_any_batch_split_and_order(spark, data_root, tmp_path):
    comments = spark.read.parquet(f"{data_root}/odd/comments.parquet")
    one = str(tmp_path / "one")
    merge_latest(comments, one, buckets=8)
    parts = comments.randomSplit([0.3, 0.3, 0.4], seed=3)
    other = str(tmp_path / "other")
    for part in reversed(parts):
        merge_latest(part, other, buckets=8)
    merge_latest(parts[1], other, buckets=8)
    assert rows_of_spark(read_state(spark, one)) == rows_of_spark(read_state(spark, other))
    assert read_state(spark, one).count() == comments.where(F.col("id").isNotNull()).select("id").distinct().count()


def _is_object(line):
    try:
        return isinstance(json.loads(line), dict)
    except (ValueError, TypeError):
        return False


def test_trimmed_records_equal_parsed_lines(spark, data_root):
    lines = spark.read.parquet(f"{data_root}/odd/dump_lines.parquet")
    for kind, prefix, names in (("posts", "RS_", POST_COLUMNS), ("comments", "RC_", COMMENT_COLUMNS)):
        got = {r["line_id"]: json.loads(r["record"]) for r in trim_dump(lines, kind).collect()}
        want = {}
        for r in lines.collect():
            if r["file"].startswith(prefix) and _is_object(r["line"]):
                doc = json.loads(r["line"])
                want[r["line_id"]] = {n: doc.get(n) for n in names}
        assert got == want


def test_bulk_load_counts_each_run(spark, data_root, tmp_path):
    lines = spark.read.parquet(f"{data_root}/sf0.01/dump_lines.parquet")
    root = str(tmp_path / "staging")
    first = dict(bulk_load(lines, root, load_id=1).collect())
    second = dict(bulk_load(lines, root, load_id=2).collect())
    assert first == second
    staged = spark.read.parquet(root)
    assert staged.count() == 2 * sum(first.values())
    assert staged.select("oid").distinct().count() == staged.count()
    assert all(len(r[0]) == 24 for r in staged.select("oid").collect())
    first_ids = [r[0] for r in staged.where("load_id = 1").select("oid").collect()]
    second_ids = [r[0] for r in staged.where("load_id = 2").select("oid").collect()]
    assert max(first_ids) < min(second_ids)


def test_replay_continues_counts_and_second_run_sends_nothing(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.01"
    staged = spark.read.parquet(f"{data_dir}/staged_docs.parquet")
    marks_path = str(tmp_path / "marks")
    spark.read.parquet(f"{data_dir}/send_marks.parquet").write.parquet(marks_path)
    before = {r["source"]: r["cnt"] for r in staging.newest_marks(spark.read.parquet(marks_path)).collect()}
    sent = staging.replay_to_topics(staged, marks_path, str(tmp_path / "topics"), run_id=1).collect()
    by_topic = {}
    for r in sorted(sent, key=lambda r: r["seq"]):
        by_topic.setdefault(r["topic"], []).append(int(r["key"]))
    for source, topic in (("posts", "forum_posts"), ("comments", "forum_comments")):
        keys = by_topic.get(topic, [])
        start = before.get(source, 0)
        assert keys == list(range(start + 1, start + 1 + len(keys)))
    assert [r["seq"] for r in sorted(sent, key=lambda r: r["seq"])] == list(range(1, len(sent) + 1))
    again = staging.replay_to_topics(staged, marks_path, str(tmp_path / "topics"), run_id=2)
    assert again.count() == 0


def test_encode_messages_keys_are_dense_per_topic(spark, data_root):
    msgs = ingest.encode_messages(spark, f"{data_root}/odd").collect()
    for topic in ("forum_posts", "forum_comments"):
        keys = sorted(int(r["key"]) for r in msgs if r["topic"] == topic)
        assert keys == list(range(1, len(keys) + 1))
