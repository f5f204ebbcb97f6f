"""Moderation signals and post status."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AUTHOR_DELETED = "AuthorDeleted"
SELF_DELETED = "SelfDeleted"
MOD_DELETED = "ModDeleted"
AUTO_DELETED = "AutoDeleted"
ACTIVE = "Active"


def moderated_posts(silver_comments: DataFrame) -> DataFrame:
    """One row per post that received moderator or automoderator comments.

    The flags are OR-ed over all such comments (partial aggregation, so a
    post with a huge thread costs no more than any other).
    """
    mod = F.coalesce(F.col("deleted_by_mod"), F.lit(False))
    auto = F.coalesce(F.col("deleted_by_auto"), F.lit(False))
    return (
        silver_comments.where((mod | auto) & F.col("link_clean").isNotNull())
        .groupBy(F.col("link_clean").alias("post_key"))
        .agg(F.bool_or(mod).alias("by_mod"), F.bool_or(auto).alias("by_auto"))
    )


def status(acc_deleted: Column, post_deleted: Column, by_mod: Column, by_auto: Column) -> Column:
    """The first status that applies; a null flag does not apply."""
    def yes(c: Column) -> Column:
        return F.coalesce(c, F.lit(False))

    return (
        F.when(yes(acc_deleted), F.lit(AUTHOR_DELETED))
        .when(yes(post_deleted) & yes(acc_deleted == F.lit(False)), F.lit(SELF_DELETED))
        .when(yes(by_mod), F.lit(MOD_DELETED))
        .when(yes(by_auto), F.lit(AUTO_DELETED))
        .otherwise(F.lit(ACTIVE))
    )


def with_status(posts: DataFrame, moderated: DataFrame, key: str = "id") -> DataFrame:
    """Add ``postStatus`` to one-row-per-post rows carrying accDeleted and postDeleted."""
    flags = moderated.withColumnRenamed("post_key", "_mod_key")
    joined = posts.join(flags, posts[key] == flags["_mod_key"], "left")
    return joined.withColumn(
        "postStatus", status(F.col("accDeleted"), F.col("postDeleted"), F.col("by_mod"), F.col("by_auto"))
    ).drop("_mod_key", "by_mod", "by_auto")


def post_status(dim_post_rows: DataFrame, moderated: DataFrame) -> DataFrame:
    """Status of every post of the post dimension."""
    return with_status(dim_post_rows, moderated, key="post_key").select("post_key", "postStatus")


def status_name(acc_deleted: bool, post_deleted: bool, by_mod: bool, by_auto: bool) -> str:
    """``status`` of one post whose flags aren't null."""
    flags = {AUTHOR_DELETED: acc_deleted, SELF_DELETED: post_deleted, MOD_DELETED: by_mod, AUTO_DELETED: by_auto}
    return next((name for name, applies in flags.items() if applies), ACTIVE)


def status_signals(silver_posts: DataFrame, silver_comments: DataFrame) -> DataFrame:
    """What bears on the status of posts, one row per delivery of a post (``is_post``) and per moderator's comment.

    No column is null; the inputs may be streams.
    """
    def yes(column: str) -> Column:
        return F.coalesce(F.col(column), F.lit(False)).alias(column)

    no = F.lit(False)
    posts = silver_posts.where("id is not null").select(
        F.col("id").alias("post_key"), F.lit(True).alias("is_post"), F.col("retrieved_on").isNull().alias("late"),
        F.coalesce("retrieved_on", F.lit(0)).alias("retrieved_on"), yes("accDeleted"),
        F.coalesce(F.col("postDeleted") & ~F.col("accDeleted"), no).alias("postDeleted"), no.alias("by_mod"), no.alias("by_auto"))
    marks = silver_comments.where("(deleted_by_mod or deleted_by_auto) and link_clean is not null").select(
        F.col("link_clean").alias("post_key"), no.alias("is_post"), no.alias("late"), F.lit(0).cast("long").alias("retrieved_on"), no.alias("accDeleted"),
        no.alias("postDeleted"), yes("deleted_by_mod").alias("by_mod"), yes("deleted_by_auto").alias("by_auto"))
    return posts.unionByName(marks)


def status_evidence(silver_posts: DataFrame, silver_comments: DataFrame, columns: Sequence[str] = ("accDeleted", "postDeleted")) -> DataFrame:
    """Per post id, what its status rests on: the deletion flags of its first delivery and its moderators' comments.

    ``first`` holds ``columns`` of that delivery; it is null while only comments are known.  All parts are minima and ORs, so rows may
    come in any order, in any batches and repeatedly; the inputs may be streams.
    """
    delivery = F.struct(F.col("retrieved_on").isNull().alias("late"), "retrieved_on", *columns)
    posts = silver_posts.where(F.col("id").isNotNull()).select(F.col("id").alias("post_key"), delivery.alias("first"))
    mod = F.coalesce(F.col("deleted_by_mod"), F.lit(False))
    auto = F.coalesce(F.col("deleted_by_auto"), F.lit(False))
    marks = silver_comments.where((mod | auto) & F.col("link_clean").isNotNull()).select(
        F.col("link_clean").alias("post_key"), mod.alias("by_mod"), auto.alias("by_auto")
    )
    return posts.unionByName(marks, allowMissingColumns=True).groupBy("post_key").agg(
        F.min("first").alias("first"), F.bool_or("by_mod").alias("by_mod"), F.bool_or("by_auto").alias("by_auto")
    )


def newest_status(stored: DataFrame) -> DataFrame:
    """One status per post from a table that adds a row, in a later batch, whenever a status changes."""
    return stored.groupBy("post_key").agg(F.max_by("postStatus", "batch_id").alias("postStatus"))


def refresh_post_status(chosen_posts: DataFrame, silver_comments: DataFrame) -> DataFrame:
    """Posts whose status changed because moderation comments arrived after the post.

    ``old_status`` counts only moderation comments created no later than the
    post's own retrieval; ``new_status`` counts all of them.  Only the
    moderation comments are joined to the posts, never the whole comment table.
    """
    mod = F.coalesce(F.col("deleted_by_mod"), F.lit(False))
    auto = F.coalesce(F.col("deleted_by_auto"), F.lit(False))
    signals = silver_comments.where((mod | auto) & F.col("link_clean").isNotNull()).select(
        F.col("link_clean").alias("_post"), F.col("created_utc").alias("_made"), mod.alias("_mod"), auto.alias("_auto")
    )
    posts = chosen_posts.select(F.col("id").alias("post_key"), "accDeleted", "postDeleted", "retrieved_on")
    timed = signals.join(posts.select(F.col("post_key").alias("_post"), "retrieved_on"), "_post")
    early = F.col("_made").isNotNull() & F.col("retrieved_on").isNotNull() & (F.col("_made") <= F.col("retrieved_on"))
    per_post = timed.groupBy(F.col("_post").alias("post_key")).agg(
        F.bool_or(F.col("_mod")).alias("new_mod"),
        F.bool_or(F.col("_auto")).alias("new_auto"),
        F.bool_or(early & F.col("_mod")).alias("old_mod"),
        F.bool_or(early & F.col("_auto")).alias("old_auto"),
    )
    both = posts.join(per_post, "post_key", "inner").select(
        "post_key",
        status(F.col("accDeleted"), F.col("postDeleted"), F.col("old_mod"), F.col("old_auto")).alias("old_status"),
        status(F.col("accDeleted"), F.col("postDeleted"), F.col("new_mod"), F.col("new_auto")).alias("new_status"),
    )
    return both.where(F.col("old_status") != F.col("new_status"))
