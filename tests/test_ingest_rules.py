"""Rules of reading raw records, and tables stored as several files.  All records here are made up."""

import json
import time

import pytest
from pyspark.sql import functions as F

from forumlake.functions.json_fields import is_json_object, parse_variant
from forumlake.plans import refine, reports, streams
from forumlake.plans.lake import Lake
from forumlake.sources.dumps import object_id, scan_dump, trim_dump
from forumlake.sources.messages import decode_messages, quarantine
from tests.compare import rows_of_spark

LINES = ['{"id":"a","created_utc":1704067200.0,"score":3}', '{"id":"b"} {"id":"c"}', '{"id":"d"} x}', '{"id":"e","id":"f"}',
         '{"id":"g","created_utc":12345678901234567890}',
         '{"id":"h"}] junk }', '{"id":"i"}] [{"id":"j"}', '{"id":"k"}} junk }', '{"id":"l"}, "w":{"id":"m"}']


def test_telling_objects_apart_costs_no_more_than_parsing_them(spark):
    text = F.concat(F.lit('{"id":"a","body":"'), F.repeat(F.lit("word "), F.lit(100_000) + F.col("id").cast("int") % 2), F.lit('"}'))
    rows = spark.range(0, 400, 1, 4).select(text.alias("text"))

    def seconds(column):
        best = []
        for _ in range(3):
            start = time.perf_counter()
            rows.select(column.alias("x")).write.format("noop").mode("overwrite").save()
            best.append(time.perf_counter() - start)
        return min(best)

    assert seconds(is_json_object(F.col("text"))) < 5 * seconds(parse_variant(F.col("text")).isNotNull())


def test_only_one_whole_object_counts_and_values_stay(spark):
    lines = spark.createDataFrame([(i, "RC_2024-01", x) for i, x in enumerate(LINES)], "line_id long, file string, line string")
    got = {r["line_id"]: r["record"] for r in trim_dump(lines, "comments").collect()}
    assert set(got) == {0, 3, 4} and '"created_utc":1704067200.0' in got[0] and '"created_utc":12345678901234567890' in got[4]
    assert json.loads(got[3])["id"] == "f" and json.loads(got[0])["body"] is None
    corrupt = {r["line_id"] for r in scan_dump(lines, "comments").where("corrupt is not null").collect()}
    assert corrupt == {1, 2, 5, 6, 7, 8}
    messages = spark.createDataFrame([("forum_comments", 0, i, x) for i, x in enumerate([*LINES, got[0]])], "topic string, partition int, offset long, value string")
    assert decode_messages(messages, "forum_comments").where("id is null").count() == 6
    bad = {r["offset"]: r["reason"] for r in quarantine(messages).collect()}
    assert bad == {0: "mistyped", 4: "mistyped", 9: "mistyped"} | dict.fromkeys((1, 2, 5, 6, 7, 8), "malformed")


def test_row_ids_differ_in_any_partition(spark):
    rows = spark.range(40).select(F.explode(F.array(*[F.lit(p) for p in (0, 1, 65_535, 65_536, 65_537, 800_000, 16_000_000)])).alias("part"), "id")
    ids = [r[0] for r in rows.orderBy("part", "id").select(object_id(1_704_067_200_000_000_000, F.col("part"), F.col("id"))).collect()]
    assert ids == sorted(set(ids)) and {len(x) for x in ids} == {24}


@pytest.fixture(scope="module")
def folders(spark, data_root, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("folders"))
    for name in ("posts", "comments", "topic_log", "emotion_texts", "emotion_names"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("name", ["stream_bronze_posts", "stream_silver_comments", "stream_post_dims", "stream_comment_dims", "stream_fact_posts", "stream_fact_comments"])
def test_streams_read_folders_like_files(spark, data_root, folders, name):
    job = getattr(streams, name)
    assert rows_of_spark(job(spark, folders)) == rows_of_spark(job(spark, f"{data_root}/sf0.001"))


def test_repeating_an_old_batch_stores_nothing_twice(spark):
    lake = Lake.fresh(spark, "repeat")
    for batch, keys in ((0, "ab"), (1, "bc"), (0, "ab"), (0, "abc")):
        lake.extend("dim", spark.createDataFrame([(k,) for k in keys], "k string"), "k", batch)
    assert sorted(r["k"] for r in lake.read("gold", "dim").collect()) == ["a", "b", "c"]


def test_status_shuffles_no_text(spark, data_root):
    plan = refine.post_status(spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    grouped = [line for line in plan.splitlines() if "Aggregate [id" in line]
    assert grouped and not any("selftext" in line or "title" in line for line in grouped)


def test_rollup_sums_up(spark, data_root):
    got = reports.subreddit_daily_rollup(spark, f"{data_root}/odd").toPandas()
    assert (got[["active", "author_deleted", "self_deleted", "mod_deleted", "auto_deleted"]].sum(axis=1) == got["posts"]).all()
    hours = reports.hourly_activity(spark, f"{data_root}/odd").toPandas()
    assert got["posts"].sum() == hours["posts"].sum() and got["comments"].sum() == hours["comments"].sum()
    assert (got["spam_share"].isna() == (got["posts"] == 0)).all() and not got.duplicated(["subreddit", "day"]).any()
