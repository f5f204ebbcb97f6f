"""What communities suddenly talk about, and how people feel about topics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumlake.functions.timeparts import utc_date

#: Texts that stand for something taken away.
NO_TEXT = ["[removed]", "[deleted]"]
#: Strength that chance alone exceeds for one word in a thousand.
LEAST_STRENGTH = 10.83


def monday(seconds: Column) -> Column:
    """The Monday of the UTC week of an epoch time."""
    return F.date_sub(F.next_day(utc_date(seconds), "Mon"), 7)


def said(*parts: str) -> Column:
    """The given text columns joined by spaces, without what was removed or deleted."""
    return F.concat_ws(" ", *(F.when(~F.col(p).isin(*NO_TEXT), F.col(p)) for p in parts))


def trending_terms(texts: DataFrame, least_strength: float = LEAST_STRENGTH) -> DataFrame:
    """Per subreddit and week, words in a larger share of its texts than in those of the four weeks before.

    ``texts(subreddit, created_utc, text)`` has one row per post and comment.  ``strength`` is the log-likelihood
    ratio of the two shares.  Words are counted once per text and combined per task before the shuffle; the
    weeks before are then a sum over at most four rows of the same word, so no text is read twice.
    """
    found = F.array_distinct(F.transform(F.regexp_extract_all("text", F.lit(r"[\p{L}\p{M}\p{N}]+"), 0), F.lower))
    rows = texts.where("subreddit is not null and created_utc is not null").select(
        "subreddit", monday(F.col("created_utc")).alias("week"), found.alias("words")).where("size(words) > 0")

    def with_weeks_before(counts: DataFrame, name: str, *key: str) -> DataFrame:
        before = Window.partitionBy("subreddit", *key).orderBy(F.unix_date("week")).rangeBetween(-28, -1)
        return counts.withColumn(f"{name}_before", F.coalesce(F.sum(name).over(before), F.lit(0)))

    all_texts = with_weeks_before(rows.groupBy("subreddit", "week").agg(F.count(F.lit(1)).alias("all")), "all")
    words = rows.select("subreddit", "week", F.explode("words").alias("word")).groupBy("subreddit", "week", "word").agg(F.count(F.lit(1)).alias("texts"))
    both = with_weeks_before(words, "texts", "word").join(all_texts, ["subreddit", "week"])
    a, b, c, d = (F.col(x) for x in ("texts", "all", "texts_before", "all_before"))
    share = (a + c) / (b + d)
    earlier = F.when(c > 0, c * F.ln(c / (d * share))).otherwise(0.0)
    strong = both.where((d > 0) & (a * d > c * b)).withColumn("strength", 2 * (a * F.ln(a / (b * share)) + earlier))
    return strong.where(F.col("strength") >= least_strength).select("subreddit", "week", "word", "texts", "texts_before", "strength")


def topic_mood(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Per topic and week: posts about it, and the sentiment of the comments written beneath any such post.

    ``posts(post_key, created_utc, topics)`` has one row per post, ``comments(post_key, created_utc, sentiment_label)`` one
    per comment.  Comments are summed up per post, week and label before they meet the topics.
    """
    moods = {"negative": "negative", "neutral": "neutral", "positive": "positive", "failed": None}
    weekly = comments.where("created_utc is not null").groupBy("post_key", monday(F.col("created_utc")).alias("week")).agg(
        F.count(F.lit(1)).alias("comments"), *(F.count_if(F.col("sentiment_label").eqNullSafe(F.lit(label))).alias(name) for name, label in moods.items()))
    topics = posts.select("post_key", "created_utc", F.explode(F.array_distinct("topics")).alias("topic"))
    written = topics.where("created_utc is not null").select("topic", monday(F.col("created_utc")).alias("week"), F.lit(1).cast("long").alias("posts"))
    beneath = topics.select("post_key", "topic").join(weekly, "post_key").drop("post_key")
    rows = written.unionByName(beneath, allowMissingColumns=True)
    return rows.groupBy("topic", "week").agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("posts", "comments", *moods)))
