"""Dashboard and analyst report jobs over a folder of forum tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlake.functions.flags import post_text
from forumlake.operators import approx, reports, trends
from forumlake.operators.dedup import first_delivery
from forumlake.plans import rollup
from forumlake.plans.lake import Lake
from forumlake.plans.learning import predict_topics
from forumlake.plans.refine import fact_comment_rows, fact_post_rows, silver_post_rows
from forumlake.plans.scoring import folder_scorer
from forumlake.sources.tables import read_comments, read_posts


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.table_shape({"posts": read_posts(spark, data_dir), "comments": read_comments(spark, data_dir)})


def flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.flag_counts(read_posts(spark, data_dir), read_comments(spark, data_dir))


def removed_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.removed_ratio(read_posts(spark, data_dir), read_comments(spark, data_dir))


def subreddit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.subreddit_counts(read_posts(spark, data_dir))


def activity_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = first_delivery(read_posts(spark, data_dir), columns=["author_fullname", "score"])
    comments = first_delivery(read_comments(spark, data_dir), columns=["author_fullname", "score"])
    return reports.activity_totals(posts, comments)


def hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = first_delivery(read_posts(spark, data_dir), columns=["subreddit", "created_utc"])
    comments = first_delivery(read_comments(spark, data_dir), columns=["subreddit", "created_utc"])
    return reports.hourly_activity(posts, comments)


def sentiment_trend(spark: SparkSession, data_dir: str, scorer=None) -> DataFrame:
    scorer = scorer or folder_scorer(spark, data_dir)
    posts = first_delivery(read_posts(spark, data_dir), columns=["title", "selftext", "subreddit", "created_utc"]).select(
        "subreddit", "created_utc", post_text(F.col("title"), F.col("selftext")).alias("text")
    )
    comments = first_delivery(read_comments(spark, data_dir), columns=["body", "subreddit", "created_utc"]).select(
        "subreddit", "created_utc", F.col("body").alias("text")
    )
    scored = scorer.score(posts.unionByName(comments), "text")
    return reports.sentiment_trend(scored)


def top_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_domains(read_posts(spark, data_dir))


def weekday_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = first_delivery(read_posts(spark, data_dir), columns=["created_utc"])
    comments = first_delivery(read_comments(spark, data_dir), columns=["created_utc"])
    return reports.weekday_hour_heatmap(posts, comments)


def subreddit_type_treemap(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.subreddit_type_treemap(first_delivery(read_posts(spark, data_dir), columns=["post_hint", "subreddit"]))


def subreddit_bubbles(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = ["subreddit", "subreddit_subscribers", "score", "num_comments"]
    return reports.subreddit_bubbles(first_delivery(read_posts(spark, data_dir), columns=columns))


def spam_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.spam_domains(fact_post_rows(spark, data_dir, ["domain", "isPostSpam"]))


def spam_threshold_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.spam_threshold_report(silver_post_rows(spark, data_dir))


def moderation_by_subreddit(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = ["subreddit", "created_utc", "deleted_by_mod", "deleted_by_auto", "cmtDeleted"]
    return reports.moderation_by_subreddit(fact_comment_rows(spark, data_dir, columns))


def author_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = ["author_fullname", "score", "created_utc"]
    posts = first_delivery(read_posts(spark, data_dir), columns=columns)
    comments = first_delivery(read_comments(spark, data_dir), columns=columns)
    return reports.author_activity(posts, comments)


def post_listings(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return reports.post_listings(first_delivery(read_posts(spark, data_dir), columns=["subreddit", "created_utc", "score"]), n)


def approx_daily_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_daily_authors(read_posts(spark, data_dir), read_comments(spark, data_dir))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_score_quantiles(first_delivery(read_comments(spark, data_dir), columns=["subreddit", "score"]))


def comment_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = first_delivery(read_posts(spark, data_dir), columns=["created_utc"])
    comments = first_delivery(read_comments(spark, data_dir), columns=["created_utc", "link_id", "subreddit"])
    return reports.comment_delay(posts, comments)


def author_first_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.author_first_activity(read_posts(spark, data_dir), read_comments(spark, data_dir))


def subreddit_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored daily figures of each subreddit, after the folder's rows were merged into them as a batch."""
    lake = Lake.fresh(spark, "daily-rollup")
    rollup.add_batch(lake, read_posts(spark, data_dir), read_comments(spark, data_dir), 0)
    return rollup.stored_rollup(lake)


def subreddit_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.subreddit_overlap(read_posts(spark, data_dir), read_comments(spark, data_dir))


def trending_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a subreddit uses far more in a week than in the four weeks before."""
    columns = ["subreddit", "created_utc"]
    posts = first_delivery(read_posts(spark, data_dir), columns=[*columns, "title", "selftext"]).select(*columns, trends.said("title", "selftext").alias("text"))
    comments = first_delivery(read_comments(spark, data_dir), columns=[*columns, "body"]).select(*columns, trends.said("body").alias("text"))
    return trends.trending_terms(posts.unionByName(comments))


def topic_mood(spark: SparkSession, data_dir: str, scorer=None, model_path: str | None = None) -> DataFrame:
    """Per topic and week, its new posts and the mood of the comments beneath its posts."""
    posts = read_posts(spark, data_dir)
    made = first_delivery(posts, columns=["created_utc"]).select(F.col("id").alias("post_key"), "created_utc")
    topics = predict_topics(spark, data_dir, model_path).select("post_key", "topics").join(made, "post_key")
    told = fact_comment_rows(spark, data_dir, ["body", "link_clean", "created_utc"])
    scored = (scorer or folder_scorer(spark, data_dir)).score(told, "body")
    return trends.topic_mood(topics, scored.select(F.col("link_clean").alias("post_key"), "created_utc", "sentiment_label"))
