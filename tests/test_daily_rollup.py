"""Stored daily figures: the same for any batches, and only touched days are written again."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from forumlake.operators import reports
from forumlake.operators.dedup import first_delivery
from forumlake.plans import refine, rollup
from forumlake.plans.lake import Lake
from forumlake.sources.tables import read_comments, read_posts
from tests.compare import rows_of_spark


def from_scratch(spark, data_dir):
    columns = ["subreddit", "created_utc", "author_fullname"]
    comments = first_delivery(read_comments(spark, data_dir), columns=columns)
    return reports.subreddit_daily_rollup(refine.posts_with_status(spark, data_dir, *columns, "isPostSpam"), comments)


@pytest.mark.parametrize("order", [[0, 1, 2], [2, 0, 1, 1, 0]])
def test_any_batches_give_the_same_figures(spark, data_root, tmp_path, order):
    data_dir = f"{data_root}/odd"
    lake = Lake(spark, str(tmp_path))
    for batch_id, part in enumerate(order):
        # Deliveries of one record and the comments on a post fall into different batches.
        posts, comments = (rows.where(F.pmod(F.xxhash64(*rows.columns), F.lit(3)) == part) for rows in (read_posts(spark, data_dir), read_comments(spark, data_dir)))
        rollup.add_batch(lake, posts, comments, batch_id)
    want = from_scratch(spark, data_dir)
    assert rows_of_spark(rollup.stored_rollup(lake).select(*want.columns)) == rows_of_spark(want)


def test_only_touched_days_are_written(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.001"
    lake = Lake(spark, str(tmp_path))
    posts, comments = read_posts(spark, data_dir), read_comments(spark, data_dir)
    rollup.add_batch(lake, posts, comments, 0)

    def files():
        return {f for f in Path(lake.path("gold", rollup.ROLLUP)).glob("day=*/*.parquet")}

    first = files()
    rollup.add_batch(lake, posts, comments, 1)
    assert files() == first
    # A moderator's comment of a later day changes the status of a post, and so the figures of the post's day.
    figures = rollup.stored_rollup(lake)
    post = refine.post_status(spark, data_dir).where("postStatus = 'Active'").join(posts.select(F.col("id").alias("post_key"), "created_utc", "subreddit"), "post_key")
    post = post.where("created_utc is not null and subreddit is not null").orderBy("post_key").first()
    late = comments.limit(1).withColumns({
        "id": F.lit("late"), "link_id": F.lit("t3_" + post["post_key"]), "author": F.lit("AutoModerator"), "author_fullname": F.lit("t2_auto"),
        "created_utc": F.lit(post["created_utc"] + 40 * 86400), "subreddit": F.lit(post["subreddit"])})
    before = {tuple(r)[:2]: r["auto_deleted"] for r in figures.collect()}
    rollup.add_batch(lake, posts.limit(0), late, 2)
    after = {tuple(r)[:2]: r["auto_deleted"] for r in rollup.stored_rollup(lake).collect()}
    assert sum(after.values()) == sum(before.values()) + 1
    written = {f.parent.name for f in files() - first}
    assert len(written) == 2 and len(first - files()) <= 2
