"""Hand-written edge rows for the silver flags and time handling."""

import datetime as dt

from pyspark.sql import functions as F

from forumlake.functions import flags, timeparts
from forumlake.operators.silver import silver_comments, silver_posts
from forumlake.schemas import COMMENT_SCHEMA, POST_SCHEMA


def _post(**kw):
    row = {name: None for name in POST_SCHEMA.names}
    row.update(kw)
    return row


def test_title_url_overlap_and_spam(spark):
    # Titles, URLs and domains below are made up for the test.
    rows = [
        _post(id="a", title="Big Cat Runs Far Away", url="http://n.io/big-cat-runs", domain="n.io", subreddit="x"),
        _post(id="b", title="Big Cat Runs Far Away", url="http://n.io/big-cat-runs", domain="self.x", subreddit="x"),
        _post(id="c", title="", url="zzz", domain="d", subreddit="x"),
        _post(id="d", title="a  b ", url="zzz", domain="d", subreddit="x"),
        _post(id="e", title="word", url=None, domain="d", subreddit="x"),
        _post(id="f", title=None, url="zzz", domain="d", subreddit="x"),
        _post(id="g", title="ÉCOLE", url="http://x/école", domain="d", subreddit="x"),
    ]
    df = silver_posts(spark.createDataFrame(rows, POST_SCHEMA))
    got = {r["id"]: (r["matchPercent"], r["isPostSpam"]) for r in df.collect()}
    assert got["a"] == (60.0, True)
    assert got["b"] == (60.0, False)
    assert got["c"] == (100.0, True)
    assert got["d"] == (50.0, False)
    assert got["e"] == (0.0, False)
    assert got["f"] == (None, None)
    assert got["g"] == (100.0, True)


def test_deleted_author_and_removed_body(spark):
    # Author names and fullnames below are made up for the test.
    rows = [
        _post(id="1", author="[deleted]", author_fullname=None, selftext="[removed]"),
        _post(id="2", author="[deleted]", author_fullname="t2_x", selftext="[deleted]"),
        _post(id="3", author=None, author_fullname=None, selftext=None),
        _post(id="4", author="someone", author_fullname=None, selftext=""),
    ]
    got = {r["id"]: (r["accDeleted"], r["postDeleted"]) for r in silver_posts(spark.createDataFrame(rows, POST_SCHEMA)).collect()}
    assert got == {"1": (True, True), "2": (False, False), "3": (None, None), "4": (False, False)}


def test_comment_ids_and_moderators(spark):
    row = {name: None for name in COMMENT_SCHEMA.names}
    # Moderator accounts and ids below are made up for the test.
    rows = [
        dict(row, id="1", parent_id="t1_t3_a", link_id="t3_a", author="Cats-ModTeam"),
        dict(row, id="2", parent_id="t2_a", link_id="t3_t3_b", author="AutoModerator"),
        dict(row, id="3", parent_id="t3_a", link_id="a_t3_", author="automoderator"),
        dict(row, id="4", parent_id=None, link_id=None, author=None),
    ]
    df = silver_comments(spark.createDataFrame(rows, COMMENT_SCHEMA))
    got = {r["id"]: (r["parent_clean"], r["link_clean"], r["deleted_by_mod"], r["deleted_by_auto"]) for r in df.collect()}
    assert got["1"] == ("t3_a", "a", True, False)
    assert got["2"] == ("t2_a", "t3_b", False, True)
    assert got["3"] == ("a", "a_t3_", False, False)
    assert got["4"] == (None, None, None, None)


def test_epoch_is_the_same_instant_in_any_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(1730615400,)], "s bigint").select(
            F.unix_seconds(timeparts.epoch_to_time(F.col("s"))).alias("back"),
            timeparts.utc_text(F.col("s")).alias("text"),
            timeparts.utc_hour(F.col("s")).alias("hour"),
            timeparts.utc_day_of_week(F.col("s")).alias("dow"),
            timeparts.utc_date(F.col("s")).alias("day"),
        )
        r = df.first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert r["back"] == 1730615400
    assert r["text"] == "2024-11-03 06:30:00"
    assert r["hour"] == 6
    assert r["dow"] == 1
    assert r["day"] == dt.date(2024, 11, 3)


def test_post_text_skips_nulls(spark):
    df = spark.createDataFrame([("a", None), (None, "b"), (None, None), ("a", "b")], "t string, b string")
    assert [r[0] for r in df.select(flags.post_text(F.col("t"), F.col("b"))).collect()] == ["a", "b", "", "a b"]
