"""Catching up, late keys, small files and live post status."""

import pytest

from forumlake.operators.moderation import newest_status
from forumlake.operators.silver import silver_comments
from forumlake.plans import refine, streams
from forumlake.plans.lake import Lake
from forumlake.schemas import COMMENT_SCHEMA, POST_SCHEMA
from forumlake.sources.tables import read_comments, read_posts
from forumlake.streaming import jobs
from forumlake.streaming.sources import table_stream
from tests.compare import rows_of_spark


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_live_status_equals_batch_status(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert rows_of_spark(streams.maintain_post_status(spark, data_dir)) == rows_of_spark(refine.post_status(spark, data_dir))


def test_live_status_with_comments_ahead_and_a_restart(spark, data_root, tmp_path):
    data_dir = f"{data_root}/odd"
    posts, comments = read_posts(spark, data_dir), read_comments(spark, data_dir)
    feeds = {"posts": str(tmp_path / "posts"), "comments": str(tmp_path / "comments")}
    lake = Lake(spark, str(tmp_path / "lake"))
    posts.limit(0).write.parquet(feeds["posts"])

    def run():
        streams_of = [table_stream(spark, feeds[k], s, max_files_per_trigger=1) for k, s in (("posts", POST_SCHEMA), ("comments", COMMENT_SCHEMA))]
        jobs.start_post_status(*streams_of, lake, str(tmp_path / "progress")).awaitTermination()

    comments.repartition(2).write.parquet(feeds["comments"])
    run()
    posts.repartition(2).write.mode("append").parquet(feeds["posts"])
    run()
    want = rows_of_spark(refine.post_status(spark, data_dir))
    assert rows_of_spark(newest_status(lake.stored("gold", "post_status"))) == want
    rows = lake.stored("gold", "post_status").count()
    posts.write.mode("append").parquet(feeds["posts"])
    run()
    assert lake.stored("gold", "post_status").count() == rows


def _first(rows):
    """The rows of each id that have its smallest ``retrieved_on``."""
    groups = {}
    for r in rows:
        groups.setdefault(r["id"], []).append(r)
    out = {}
    for key, group in groups.items():
        order = [(r["retrieved_on"] is None, r["retrieved_on"] or 0) for r in group]
        out[key] = [r for r, o in zip(group, order) if o == min(order)]
    return out
