"""Batch jobs of the silver and gold layers over a folder of forum tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlake.functions.flags import post_text
from forumlake.operators import dimensions as dims
from forumlake.operators import facts, moderation, reports, threads
from forumlake.operators.dedup import first_delivery
from forumlake.operators.silver import silver_comments as enrich_comments
from forumlake.operators.silver import silver_posts as enrich_posts
from forumlake.plans.lake import Lake
from forumlake.plans.scoring import folder_scorer
from forumlake.sources.tables import read_comments, read_posts


# ---------------------------------------------------------------- shared inputs

def silver_post_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich_posts(read_posts(spark, data_dir))


def silver_comment_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich_comments(read_comments(spark, data_dir))


def fact_post_rows(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """One silver row per post id: its first delivery, with the needed columns."""
    return first_delivery(silver_post_rows(spark, data_dir), columns=columns)


def fact_comment_rows(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """One silver row per comment id: its first delivery, with the needed columns."""
    return first_delivery(silver_comment_rows(spark, data_dir), columns=columns)


STATUS_FLAGS = ["accDeleted", "postDeleted"]
POST_FACT_INPUT = [*STATUS_FLAGS, "title", "selftext", "subreddit", "created_utc", "author_fullname", "post_hint", "score",
                   "num_comments", "total_awards_received", "subreddit_subscribers"]
COMMENT_FACT_INPUT = ["body", "subreddit", "link_clean", "created_utc", "author_fullname", "score", "controversiality",
                      "total_awards_received"]


# ---------------------------------------------------------------- silver

def silver_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver post table (every bronze post, enriched) and return it."""
    lake = Lake.fresh(spark, "silver-posts")
    lake.write_batch("silver", "posts", silver_post_rows(spark, data_dir), 0)
    return lake.read("silver", "posts")


def silver_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver comment table (every bronze comment, enriched) and return it."""
    lake = Lake.fresh(spark, "silver-comments")
    lake.write_batch("silver", "comments", silver_comment_rows(spark, data_dir), 0)
    return lake.read("silver", "comments")


# ---------------------------------------------------------------- dimensions

def _built(spark: SparkSession, name: str, table: str, rows: DataFrame, key: str) -> DataFrame:
    lake = Lake.fresh(spark, name)
    lake.extend(table, rows, key, 0)
    return lake.read("gold", table)


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time dimension over posts and comments, built into an empty lake."""
    rows = dims.dim_time(read_posts(spark, data_dir), read_comments(spark, data_dir))
    return _built(spark, "dim-time", "dim_time", rows, "time_key")


def dim_author(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = dims.dim_author(read_posts(spark, data_dir), read_comments(spark, data_dir))
    return _built(spark, "dim-author", "dim_author", rows, "author_key")


def dim_subreddit(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = dims.dim_subreddit(read_posts(spark, data_dir))
    return _built(spark, "dim-subreddit", "dim_subreddit", rows, "subreddit_key")


def dim_post_type(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = dims.dim_post_type(read_posts(spark, data_dir))
    return _built(spark, "dim-post-type", "dim_post_type", rows, "post_hint")


def dim_post(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = dims.dim_post(fact_post_rows(spark, data_dir), chosen=True)
    return _built(spark, "dim-post", "dim_post", rows, "post_key")


def dim_comment(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = dims.dim_comment(fact_comment_rows(spark, data_dir), chosen=True)
    return _built(spark, "dim-comment", "dim_comment", rows, "comment_key")


def new_dim_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Author rows that comments add to an author dimension built from posts."""
    lake = Lake.fresh(spark, "new-dim-rows")
    lake.extend("dim_author", dims.dim_author(read_posts(spark, data_dir)), "author_key", 0, origin="posts")
    from_comments = dims.dim_author(read_comments(spark, data_dir))
    lake.extend("dim_author", from_comments, "author_key", 0, origin="comments")
    stored = lake.stored("gold", "dim_author")
    return stored.where(F.col("origin") == "comments").select("author", "author_key")


# ---------------------------------------------------------------- moderation and status

def moderated_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return moderation.moderated_posts(silver_comment_rows(spark, data_dir))


def posts_with_status(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    moderated = moderation.moderated_posts(silver_comment_rows(spark, data_dir))
    return moderation.with_status(fact_post_rows(spark, data_dir, [*STATUS_FLAGS, *columns]), moderated, key="id")


def post_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return posts_with_status(spark, data_dir).select(F.col("id").alias("post_key"), "postStatus")


def refresh_post_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts whose status changed after they arrived.

    The status table first holds every post's status on arrival; the changes are then added as a
    new batch, which leaves all other rows alone (see ``stored_post_status``).
    """
    return refresh_stored_status(spark, data_dir, Lake.fresh(spark, "post-status"))


def stored_post_status(lake: Lake) -> DataFrame:
    """The status of each post as the table has it now: that of its newest batch."""
    return moderation.newest_status(lake.stored("gold", "post_status"))


def refresh_stored_status(spark: SparkSession, data_dir: str, lake: Lake) -> DataFrame:
    chosen = fact_post_rows(spark, data_dir, STATUS_FLAGS)
    comments = silver_comment_rows(spark, data_dir)
    changed = moderation.refresh_post_status(chosen, comments).checkpoint()
    now = post_status(spark, data_dir).join(changed.select("post_key", "old_status"), "post_key", "left")
    arrived = now.select("post_key", F.coalesce("old_status", "postStatus").alias("postStatus"))
    lake.write_batch("gold", "post_status", arrived, 0)
    lake.write_batch("gold", "post_status", changed.select("post_key", F.col("new_status").alias("postStatus")), 1)
    return changed


def status_by_subreddit_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per subreddit, UTC hour and status: bronze to dashboard in one job."""
    return reports.status_by_subreddit_hour(posts_with_status(spark, data_dir, "subreddit", "created_utc"))


# ---------------------------------------------------------------- facts

def fact_post_table(spark: SparkSession, data_dir: str, scorer=None) -> DataFrame:
    posts = read_posts(spark, data_dir)
    moderated = moderation.moderated_posts(silver_comment_rows(spark, data_dir))
    return facts.fact_posts(fact_post_rows(spark, data_dir, POST_FACT_INPUT), dims.dim_subreddit(posts), moderated,
                            scorer or folder_scorer(spark, data_dir))


def fact_comment_table(spark: SparkSession, data_dir: str, scorer=None) -> DataFrame:
    posts = read_posts(spark, data_dir)
    post_keys = posts.select(F.col("id").alias("post_key"))
    return facts.fact_comments(fact_comment_rows(spark, data_dir, COMMENT_FACT_INPUT), dims.dim_subreddit(posts), post_keys,
                               scorer or folder_scorer(spark, data_dir))


def fact_posts(spark: SparkSession, data_dir: str, scorer=None) -> DataFrame:
    """Append the post fact rows to an empty fact table and return it."""
    lake = Lake.fresh(spark, "fact-posts")
    lake.append_new("fact_posts", fact_post_table(spark, data_dir, scorer), "post_key", 0)
    return lake.read("gold", "fact_posts")


def fact_comments(spark: SparkSession, data_dir: str, scorer=None) -> DataFrame:
    lake = Lake.fresh(spark, "fact-comments")
    lake.append_new("fact_comments", fact_comment_table(spark, data_dir, scorer), "comment_key", 0)
    return lake.read("gold", "fact_comments")


def orphan_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    chosen = first_delivery(read_comments(spark, data_dir), columns=["link_id", "subreddit"])
    return reports.orphan_comments(chosen, read_posts(spark, data_dir))


# ---------------------------------------------------------------- threads

THREAD_COLUMNS = ["author_fullname", "parent_id", "link_id"]

def thread_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    return threads.thread_depth(first_delivery(read_comments(spark, data_dir), columns=THREAD_COLUMNS))


def thread_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return threads.thread_stats(first_delivery(read_comments(spark, data_dir), columns=THREAD_COLUMNS))


def top_level_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return threads.top_level_comments(first_delivery(read_comments(spark, data_dir), columns=THREAD_COLUMNS))


# ---------------------------------------------------------------- sentiment

def score_sentiment(spark: SparkSession, data_dir: str, scorer=None) -> DataFrame:
    """Sentiment of every post (title and body) and comment (body) fact row."""
    scorer = scorer or folder_scorer(spark, data_dir)
    posts = fact_post_rows(spark, data_dir, ["title", "selftext"]).select(
        F.lit("post").alias("kind"), F.col("id"), post_text(F.col("title"), F.col("selftext")).alias("text")
    )
    comments = fact_comment_rows(spark, data_dir, ["body"]).select(F.lit("comment").alias("kind"), F.col("id"), F.col("body").alias("text"))
    scored = scorer.score(posts.unionByName(comments), "text")
    return scored.select("kind", "id", "sentiment_label", "sentiment_error")
