"""SQL over all layers, sentiment reports, dimensions and written files, each checked by its values."""

import json
from collections import Counter
from pathlib import Path

from pyspark.sql import functions as F

from forumlake.functions.sentiment import DEFAULT_SCORER, LABEL_CODES
from forumlake.operators.dimensions import dim_sentiment
from forumlake.plans import layers, learning, refine, reports
from forumlake.plans.lake import Lake
from forumlake.sources.dumps import trim_dump, write_json_lines
from forumlake.sources.tables import read_comments, read_posts, read_table
from tests.compare import assert_same, duck, rows_of_spark

FIRST_POSTS = "SELECT * FROM posts WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_on NULLS LAST) = 1"


def test_sql_over_a_folder_and_over_a_lake(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.01"
    sql = """SELECT s.subreddit, count(*) AS posts, sum(f.score) AS score, (SELECT count(*) FROM bronze_comments) AS comments
             FROM fact_posts_view f JOIN dim_subreddit s ON f.subreddit_key = s.subreddit_key GROUP BY s.subreddit"""
    want = f"""SELECT subreddit, count(*) AS posts, sum(score) AS score, (SELECT count(*) FROM comments) AS comments
               FROM ({FIRST_POSTS}) WHERE subreddit IN (SELECT subreddit FROM posts WHERE subreddit_id IS NOT NULL) GROUP BY subreddit"""
    assert_same(layers.gold_sql_job(spark, data_dir, sql), duck(data_dir), want)
    lake = Lake(spark, str(tmp_path / "lake"), database_prefix="t_sql_")
    posts, comments = read_posts(spark, data_dir), read_comments(spark, data_dir)
    lake.write_batch("bronze", "comments", comments, 0)
    layers.refresh(lake, posts, comments)
    assert_same(layers.gold_sql(lake, sql), duck(data_dir), want)


def test_post_facts_hold_the_values_of_first_deliveries(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    got = refine.fact_posts(spark, data_dir).drop("id", "sentiment_key", "postStatus", "postType_key")
    want = f"""SELECT id AS post_key, make_timestamp(created_utc * 1000000) AS time_key, author_fullname AS author_key,
                 (SELECT min(subreddit_id) FROM posts q WHERE q.subreddit = p.subreddit) AS subreddit_key,
                 score, num_comments, total_awards_received, subreddit_subscribers FROM ({FIRST_POSTS}) p"""
    assert_same(got, duck(data_dir), want)
    facts = refine.fact_posts(spark, data_dir)
    hints = refine.dim_post_type(spark, data_dir)
    named = facts.join(hints, "postType_key").select("post_key", "post_hint", "postStatus")
    first = refine.fact_post_rows(spark, data_dir, ["post_hint"]).select(F.col("id").alias("post_key"), F.coalesce("post_hint", F.lit("UNKNOWN")).alias("post_hint"))
    assert rows_of_spark(named) == rows_of_spark(first.join(refine.post_status(spark, data_dir), "post_key"))
    assert facts.select("id").distinct().count() == facts.count()


def test_sentiment_is_reported_as_scored(spark, data_root):
    data_dir = f"{data_root}/odd"
    assert dict(dim_sentiment(spark).collect()) == LABEL_CODES
    scored = refine.score_sentiment(spark, data_dir, DEFAULT_SCORER)
    texts = refine.fact_post_rows(spark, data_dir, ["title", "selftext"]).count() + refine.fact_comment_rows(spark, data_dir, ["body"]).count()
    assert scored.count() == texts and scored.where("(sentiment_label is null) != (sentiment_error is not null)").count() == 0
    where = refine.fact_post_rows(spark, data_dir, ["subreddit", "created_utc"]).select(F.lit("post").alias("kind"), "id", "subreddit", "created_utc").union(
        refine.fact_comment_rows(spark, data_dir, ["subreddit", "created_utc"]).select(F.lit("comment"), "id", "subreddit", "created_utc"))
    rows = scored.join(where, ["kind", "id"]).where("subreddit is not null and created_utc is not null and sentiment_label is not null").collect()
    want = Counter((r["subreddit"], r["created_utc"] // 86400, r["sentiment_label"]) for r in rows)
    days = Counter(key[:2] for key in want.elements())
    got = reports.sentiment_trend(spark, data_dir, DEFAULT_SCORER).withColumn("day", F.datediff("day", F.lit("1970-01-01"))).collect()
    assert {(r["subreddit"], r["day"], r["sentiment"]): r["n"] for r in got} == want
    assert all(abs(r["share"] - r["n"] / days[r["subreddit"], r["day"]]) < 1e-9 for r in got)


def test_teacher_labels_each_text_once(spark, data_root):
    data_dir = f"{data_root}/odd"
    texts = read_table(spark, data_dir, "emotion_texts").select("text_id", "text")
    got = learning.teacher_labels(spark, data_dir).join(texts, "text_id").collect()
    assert len(got) == texts.count() and all(LABEL_CODES[r["teacher_label"]] == r["sentiment"] for r in got)
    assert len({(r["text"], r["sentiment"]) for r in got}) == len({r["text"] for r in got})


def test_encoded_texts_have_one_length_and_a_mask(spark, data_root):
    rows = learning.encode_text(spark, f"{data_root}/odd").collect()
    assert rows and all(len(r["input_ids"]) == len(r["attention_mask"]) == 128 for r in rows)
    assert all(r["attention_mask"] == [int(i != 0) for i in r["input_ids"]] and r["attention_mask"] == sorted(r["attention_mask"], reverse=True) for r in rows)


def test_trimmed_records_are_written_as_json_lines(spark, data_root, tmp_path):
    trimmed = trim_dump(read_table(spark, f"{data_root}/odd", "dump_lines"), "posts")
    write_json_lines(trimmed, str(tmp_path / "out"))
    lines = [line for f in Path(tmp_path / "out").glob("part-*") for line in f.read_text().splitlines()]
    assert Counter(lines) == Counter(r["record"] for r in trimmed.collect()) and all(len(json.loads(x)) == 26 for x in lines)
