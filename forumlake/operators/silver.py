"""Silver enrichment: typed bronze rows plus derived flags; nothing is dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.functions import flags
from forumlake.functions.timeparts import epoch_to_time

POST_ADDED = ["createdDate", "accDeleted", "postDeleted", "matchPercent", "isPostSpam"]
COMMENT_ADDED = [
    "createdDate", "accDeleted", "cmtDeleted", "parent_clean", "link_clean", "deleted_by_mod", "deleted_by_auto",
]


def silver_posts(posts: DataFrame, spam_threshold: float = flags.SPAM_THRESHOLD) -> DataFrame:
    """Every bronze post with its UTC time, deletion flags, title-to-URL overlap
    and link-spam flag (one projection; the overlap is computed once)."""
    overlap = flags.title_url_overlap(F.col("title"), F.col("url"))
    enriched = posts.withColumns(
        {
            "createdDate": epoch_to_time(F.col("created_utc")),
            "accDeleted": flags.deleted_author(F.col("author"), F.col("author_fullname")),
            "postDeleted": flags.removed_body(F.col("selftext")),
            "matchPercent": overlap,
        }
    )
    return enriched.withColumn(
        "isPostSpam",
        flags.link_spam(F.col("matchPercent"), F.col("domain"), F.col("subreddit"), spam_threshold),
    )


def silver_comments(comments: DataFrame) -> DataFrame:
    """Every bronze comment with its UTC time, deletion flags, cleaned parent
    and post ids, and moderator flags."""
    author = F.col("author")
    return comments.withColumns(
        {
            "createdDate": epoch_to_time(F.col("created_utc")),
            "accDeleted": flags.deleted_author(author, F.col("author_fullname")),
            "cmtDeleted": flags.removed_body(F.col("body")),
            "parent_clean": flags.strip_parent_prefix(F.col("parent_id")),
            "link_clean": flags.strip_link_prefix(F.col("link_id")),
            "deleted_by_mod": flags.by_mod_team(author),
            "deleted_by_auto": flags.by_auto_moderator(author),
        }
    )
