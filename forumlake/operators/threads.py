"""Reply trees: where each comment sits below its post.

A comment's parent is its post ('t3_<post>') or another comment
('t1_<comment>').  Depth is found by pointer jumping: every unresolved
comment repeatedly replaces its pointer by its target's pointer and adds the
target's hop count, so a chain of length L resolves in about log2(L) rounds of
one equi-join each, however long the chains are.  Each round is checkpointed
to the shared checkpoint folder to keep the lineage short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.functions.flags import strip_link_prefix
from forumlake.session import shared_root

_DONE, _OPEN, _BAD = "done", "open", "bad"


def _initial_pointers(chosen_comments: DataFrame) -> DataFrame:
    parent = F.col("parent_id")
    to_post = parent.startswith("t3_")
    to_comment = parent.startswith("t1_")
    return chosen_comments.select(
        F.col("id").alias("node"),
        F.when(to_comment, F.substring(parent, 4, 1 << 30)).alias("next"),
        F.when(to_post | to_comment, F.lit(1)).alias("hops"),
        F.when(to_post, F.lit(_DONE)).when(to_comment, F.lit(_OPEN)).otherwise(F.lit(_BAD)).alias("state"),
    )


def _jump(state: DataFrame) -> DataFrame:
    target = state.select(
        F.col("node").alias("t_node"), F.col("next").alias("t_next"), F.col("hops").alias("t_hops"),
        F.col("state").alias("t_state"),
    )
    # Only open rows join: resolved ones have no pointer and would all meet in one task.
    joined = state.where(F.col("state") == F.lit(_OPEN)).join(target, F.col("next") == F.col("t_node"), "left")
    found = F.col("t_node").isNotNull()
    new_state = F.when(found, F.col("t_state")).otherwise(F.lit(_BAD))
    new_next = F.when(found & (F.col("t_state") == F.lit(_OPEN)), F.col("t_next"))
    new_hops = F.when(found, F.col("hops") + F.col("t_hops")).otherwise(F.col("hops"))
    moved = joined.select("node", new_next.alias("next"), new_hops.alias("hops"), new_state.alias("state"))
    return moved.unionByName(state.where(F.col("state") != F.lit(_OPEN)))


def comment_depths(chosen_comments: DataFrame) -> DataFrame:
    """``(node, depth)`` for one-row-per-comment input; depth null when the chain
    breaks (unknown parent, no prefix) or loops."""
    shared_root(chosen_comments.sparkSession)
    state = _initial_pointers(chosen_comments).checkpoint()
    open_count = state.where(F.col("state") == F.lit(_OPEN)).count()
    while open_count:
        state = _jump(state).checkpoint()
        remaining = state.where(F.col("state") == F.lit(_OPEN)).count()
        if remaining == open_count:
            # Nothing resolved this round: every open row lies on or leads into a loop.
            break
        open_count = remaining
    return state.select("node", F.when(F.col("state") == F.lit(_DONE), F.col("hops")).cast("int").alias("depth"))


def thread_depth(chosen_comments: DataFrame) -> DataFrame:
    """Every comment with its post and its depth below the post (1 = top level)."""
    depths = comment_depths(chosen_comments)
    posts = chosen_comments.select(F.col("id").alias("node"), strip_link_prefix(F.col("link_id")).alias("post_key"))
    return posts.join(depths, "node").select(F.col("node").alias("comment_key"), "post_key", "depth")


def thread_stats(chosen_comments: DataFrame, depths: DataFrame | None = None) -> DataFrame:
    """Per post thread: comments, top-level comments, deepest level, distinct commenters."""
    depths = depths if depths is not None else thread_depth(chosen_comments)
    authors = chosen_comments.select(F.col("id").alias("comment_key"), "author_fullname")
    rows = depths.where(F.col("post_key").isNotNull()).join(authors, "comment_key")
    return rows.groupBy("post_key").agg(
        F.count(F.lit(1)).alias("comments"),
        F.count_if(F.col("depth") == 1).alias("top_level"),
        F.max("depth").cast("int").alias("max_depth"),
        F.count_distinct("author_fullname").alias("authors"),
    )


def top_level_comments(chosen_comments: DataFrame) -> DataFrame:
    """Each top-level comment with the number of distinct direct replies."""
    rows = chosen_comments.select("id", "parent_id")
    replies = (
        rows.where(F.col("parent_id").startswith("t1_"))
        .groupBy(F.col("parent_id").alias("_parent"))
        .agg(F.count_distinct("id").alias("replies"))
    )
    top = rows.where(F.col("parent_id").startswith("t3_")).select(
        F.substring(F.col("parent_id"), 4, 1 << 30).alias("post_id"),
        F.col("id").alias("comment_id"),
        F.concat(F.lit("t1_"), F.col("id")).alias("_self"),
    )
    joined = top.join(replies, top["_self"] == replies["_parent"], "left")
    return joined.select("post_id", "comment_id", F.coalesce(F.col("replies"), F.lit(0)).cast("bigint").alias("replies"))
