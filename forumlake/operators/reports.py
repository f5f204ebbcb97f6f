"""Dashboard and analyst reports over the silver rows and facts.

Most reports read "fact rows": one row per post id and per comment id, the
first delivery of each (see ``dedup.first_delivery``).  Every aggregate here
is decomposable, so Spark combines per map task before shuffling and a hot
subreddit or thread does not land whole in one reduce task.  Top-k reports
keep only k rows per task before their single merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumlake.functions import flags, timeparts
from forumlake.operators.dimensions import hint_or_unknown


def _kind_rows(posts: DataFrame, comments: DataFrame, *cols: str) -> DataFrame:
    """Posts and comments as one frame of the named columns plus ``is_post``."""
    p = posts.select(*cols, F.lit(True).alias("is_post"))
    c = comments.select(*cols, F.lit(False).alias("is_post"))
    return p.unionByName(c)


def table_shape(named: dict[str, DataFrame]) -> DataFrame:
    """Column and row counts of each named table."""
    out = None
    for name, df in named.items():
        part = df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), F.lit(len(df.columns)).cast("int").alias("n_columns"), "n_rows"
        )
        out = part if out is None else out.unionByName(part)
    return out


def flag_counts(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Deleted names, null fullnames, both, and removed bodies, over every row."""
    def counts(df: DataFrame, name: str, body: str) -> DataFrame:
        deleted = F.col("author") == F.lit(flags.DELETED_AUTHOR)
        missing = F.col("author_fullname").isNull()
        return df.agg(
            F.count_if(deleted).alias("deleted_name"),
            F.count_if(missing).alias("null_fullname"),
            F.count_if(deleted & missing).alias("deleted_both"),
            F.count_if(flags.removed_body(F.col(body))).alias("removed_body"),
        ).select(F.lit(name).alias("table_name"), "*")

    return counts(posts, "posts", "selftext").unionByName(counts(comments, "comments", "body"))


def removed_ratio(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Removed bodies against kept bodies, as odds in percent (null bodies in neither)."""
    def odds(df: DataFrame, name: str, body: str) -> DataFrame:
        removed = flags.removed_body(F.col(body))
        return df.agg(
            F.count_if(removed).alias("removed"),
            F.count_if(~removed).alias("kept"),
        ).select(
            F.lit(name).alias("table_name"), "removed", "kept",
            F.try_divide(F.col("removed") * F.lit(100.0), F.col("kept")).alias("ratio"),
        )

    return odds(posts, "posts", "selftext").unionByName(odds(comments, "comments", "body"))


def ranked_top(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based ``rank``.

    ``orderBy().limit()`` becomes a per-task top-k followed by one merge of
    k rows per task; the rank window then runs over at most k rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def subreddit_counts(posts: DataFrame, k: int = 200) -> DataFrame:
    """Subreddit ids with the most post rows (null ids form their own group)."""
    counts = posts.groupBy("subreddit_id").agg(F.count(F.lit(1)).alias("n_posts"))
    ranked = ranked_top(counts, [F.col("n_posts").desc(), F.col("subreddit_id").asc_nulls_last()], k)
    return ranked.select("rank", "subreddit_id", "n_posts")


def activity_totals(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """One row of post and comment totals over fact rows, in one pass."""
    rows = _kind_rows(posts, comments, "author_fullname", "score")
    is_post = F.col("is_post")
    is_comment = ~F.col("is_post")
    return rows.agg(
        F.count_if(is_post).alias("posts"),
        F.count_if(is_comment).alias("comments"),
        F.count_distinct(F.when(is_post, F.col("author_fullname"))).alias("post_authors"),
        F.count_distinct(F.when(is_comment, F.col("author_fullname"))).alias("comment_authors"),
        F.coalesce(F.sum(F.when(is_post, F.col("score"))), F.lit(0)).cast("bigint").alias("post_score"),
        F.coalesce(F.sum(F.when(is_comment, F.col("score"))), F.lit(0)).cast("bigint").alias("comment_score"),
        F.avg(F.when(is_post, F.col("score"))).alias("post_score_mean"),
        F.avg(F.when(is_comment, F.col("score"))).alias("comment_score_mean"),
    )


def hourly_activity(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Posts and comments per subreddit and UTC hour."""
    rows = _kind_rows(posts, comments, "subreddit", "created_utc").where(
        F.col("subreddit").isNotNull() & F.col("created_utc").isNotNull()
    )
    return rows.groupBy("subreddit", timeparts.utc_hour_start(F.col("created_utc")).alias("hour")).agg(
        F.count_if(F.col("is_post")).alias("posts"), F.count_if(~F.col("is_post")).alias("comments")
    )


def sentiment_trend(scored_rows: DataFrame) -> DataFrame:
    """Count and share of each sentiment label per subreddit and UTC day.

    ``scored_rows`` holds fact rows with ``subreddit``, ``created_utc`` and
    ``sentiment_label``; rows whose scoring failed are left out.  The share
    window runs over the aggregated groups, not over the rows.
    """
    rows = scored_rows.where(
        F.col("subreddit").isNotNull() & F.col("created_utc").isNotNull() & F.col("sentiment_label").isNotNull()
    )
    counted = rows.groupBy(
        "subreddit", timeparts.utc_date(F.col("created_utc")).alias("day"), F.col("sentiment_label").alias("sentiment")
    ).agg(F.count(F.lit(1)).alias("n"))
    day = Window.partitionBy("subreddit", "day")
    return counted.withColumn("share", F.col("n") / F.sum("n").over(day))


def top_domains(posts: DataFrame, k: int = 10) -> DataFrame:
    """Link domains shared by the most distinct posts (self posts excluded)."""
    rows = posts.where(
        F.col("id").isNotNull() & F.col("domain").isNotNull() & ~F.col("domain").startswith("self.")
    )
    counts = rows.groupBy("domain").agg(F.count_distinct("id").alias("n_posts"))
    ranked = ranked_top(counts, [F.col("n_posts").desc(), F.col("domain").asc()], k)
    return ranked.select("rank", "domain", "n_posts")


def weekday_hour_heatmap(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Posts and comments per (UTC weekday, UTC hour of day) cell."""
    rows = _kind_rows(posts, comments, "created_utc").where(F.col("created_utc").isNotNull())
    cells = rows.groupBy(
        timeparts.utc_day_of_week(F.col("created_utc")).alias("day_of_week"),
        timeparts.utc_hour(F.col("created_utc")).alias("hour"),
    ).agg(F.count_if(F.col("is_post")).alias("posts"), F.count_if(~F.col("is_post")).alias("comments"))
    return cells.withColumn("total", F.col("posts") + F.col("comments"))


def subreddit_type_treemap(posts: DataFrame) -> DataFrame:
    """Posts per subreddit and post type (a missing hint reads UNKNOWN)."""
    return (
        posts.where(F.col("subreddit").isNotNull())
        .groupBy("subreddit", hint_or_unknown(F.col("post_hint")).alias("post_type"))
        .agg(F.count(F.lit(1)).alias("n_posts"))
    )


def subreddit_bubbles(posts: DataFrame) -> DataFrame:
    """Per subreddit: posts, subscribers, mean post score and comment volume."""
    return (
        posts.where(F.col("subreddit").isNotNull())
        .groupBy("subreddit")
        .agg(
            F.count(F.lit(1)).alias("posts"),
            F.max("subreddit_subscribers").alias("subscribers"),
            F.avg("score").alias("mean_score"),
            F.coalesce(F.sum("num_comments"), F.lit(0)).cast("bigint").alias("comments"),
        )
    )


def spam_domains(silver_posts_chosen: DataFrame) -> DataFrame:
    """Per link domain: posts, spam-flagged posts, unknown flags and spam share."""
    spam = F.col("isPostSpam")
    return (
        silver_posts_chosen.where(F.col("domain").isNotNull())
        .groupBy("domain")
        .agg(
            F.count(F.lit(1)).alias("posts"),
            F.count_if(F.coalesce(spam, F.lit(False))).alias("spam"),
            F.count_if(spam.isNull()).alias("unknown"),
        )
        .withColumn("spam_share", F.col("spam") / F.col("posts"))
    )


def spam_threshold_report(silver_posts_rows: DataFrame, thresholds: tuple[int, ...] = (55, 60)) -> DataFrame:
    """Posts the link-spam rule flags at each threshold, in one pass over the rows."""
    aggs = [F.count(F.lit(1)).alias("total")]
    for t in thresholds:
        test = flags.link_spam(F.col("matchPercent"), F.col("domain"), F.col("subreddit"), float(t))
        aggs.append(F.count_if(F.coalesce(test, F.lit(False))).alias(f"flagged_{t}"))
        aggs.append(F.count_if(test.isNull()).alias(f"unknown_{t}"))
    wide = silver_posts_rows.agg(*aggs)
    per_threshold = F.array(
        *[
            F.struct(
                F.lit(t).cast("int").alias("threshold"),
                F.col(f"flagged_{t}").alias("flagged"),
                F.col(f"unknown_{t}").alias("unknown"),
            )
            for t in thresholds
        ]
    )
    long = wide.select("total", F.inline(per_threshold))
    return long.select(
        "threshold", "flagged", "unknown", "total",
        F.try_divide(F.col("flagged") * F.lit(100.0), F.col("total")).alias("flagged_pct"),
    )


def moderation_by_subreddit(silver_comments_chosen: DataFrame) -> DataFrame:
    """Per subreddit and UTC day: comments, moderator, automoderator and removed ones."""
    rows = silver_comments_chosen.where(F.col("subreddit").isNotNull() & F.col("created_utc").isNotNull())
    return rows.groupBy("subreddit", timeparts.utc_date(F.col("created_utc")).alias("day")).agg(
        F.count(F.lit(1)).alias("comments"),
        F.count_if(F.coalesce(F.col("deleted_by_mod"), F.lit(False))).alias("mod_comments"),
        F.count_if(F.coalesce(F.col("deleted_by_auto"), F.lit(False))).alias("auto_comments"),
        F.count_if(F.coalesce(F.col("cmtDeleted"), F.lit(False))).alias("removed"),
    )


def author_activity(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Per account: posts, comments, score totals and first and last activity."""
    rows = _kind_rows(posts, comments, "author_fullname", "score", "created_utc").where(
        F.col("author_fullname").isNotNull()
    )
    is_post = F.col("is_post")
    return rows.groupBy(F.col("author_fullname").alias("author_key")).agg(
        F.count_if(is_post).alias("posts"),
        F.count_if(~is_post).alias("comments"),
        F.coalesce(F.sum(F.when(is_post, F.col("score"))), F.lit(0)).cast("bigint").alias("post_score"),
        F.coalesce(F.sum(F.when(~is_post, F.col("score"))), F.lit(0)).cast("bigint").alias("comment_score"),
        timeparts.epoch_to_time(F.min("created_utc")).alias("first_seen"),
        timeparts.epoch_to_time(F.max("created_utc")).alias("last_seen"),
    )


def post_listings(posts: DataFrame, n: int = 10) -> DataFrame:
    """Per subreddit, the ``n`` newest and the ``n`` highest-scored posts.

    ``row_number() <= n`` lets Spark insert a per-task group limit before the
    shuffle, so a hot subreddit ships at most ``n`` rows per task.
    """
    rows = posts.where(F.col("subreddit").isNotNull()).select("subreddit", "id", "created_utc", "score")
    out = None
    for listing, order in (("new", "created_utc"), ("top", "score")):
        w = Window.partitionBy("subreddit").orderBy(F.col(order).desc_nulls_last(), F.col("id").asc())
        ranked = rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
        part = ranked.select(
            F.lit(listing).alias("listing"), "subreddit", F.col("rank").cast("int").alias("rank"),
            F.col("id").alias("post_id"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def status_by_subreddit_hour(chosen_with_status: DataFrame) -> DataFrame:
    """Posts per subreddit, UTC hour and status."""
    rows = chosen_with_status.where(F.col("subreddit").isNotNull() & F.col("created_utc").isNotNull())
    return rows.groupBy(
        "subreddit", timeparts.utc_hour_start(F.col("created_utc")).alias("hour"), "postStatus"
    ).agg(F.count(F.lit(1)).alias("n_posts"))


def orphan_comments(chosen_comments: DataFrame, posts: DataFrame) -> DataFrame:
    """Comments whose post id (link id without 't3_') names no post."""
    known = posts.where(F.col("id").isNotNull()).select(F.col("id").alias("_post")).distinct()
    rows = chosen_comments.select(
        F.col("id").alias("comment_key"), flags.strip_link_prefix(F.col("link_id")).alias("link_clean"), "subreddit"
    )
    return rows.join(known, rows["link_clean"] == known["_post"], "left_anti")


def comment_delay(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Per subreddit: median and 90th percentile of the seconds between a post and its comments.

    Takes one row per post and comment.  Both figures are delays that occur; a comment dated before
    its post has a negative one.  Equal delays are counted per task before they are shuffled.
    """
    made = posts.select(F.col("id").alias("_post"), F.col("created_utc").alias("_made"))
    linked = comments.where("subreddit is not null").withColumn("_link", flags.strip_link_prefix(F.col("link_id")))
    delays = linked.join(made, F.col("_link") == F.col("_post")).select("subreddit", (F.col("created_utc") - F.col("_made")).alias("delay"))
    return delays.where("delay is not null").groupBy("subreddit").agg(
        F.count(F.lit(1)).alias("comments"),
        F.expr("percentile_disc(0.5) within group (order by delay)").cast("bigint").alias("median_seconds"),
        F.expr("percentile_disc(0.9) within group (order by delay)").cast("bigint").alias("p90_seconds"),
    )


def author_first_activity(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Per subreddit and week (its Monday): authors whose first post or comment there falls in it."""
    rows = _kind_rows(posts, comments, "subreddit", "author_fullname", "created_utc").dropna(subset=["subreddit", "author_fullname", "created_utc"])
    first = rows.groupBy("subreddit", "author_fullname").agg(F.min("created_utc").alias("first"))
    monday = F.date_sub(F.next_day(timeparts.utc_date(F.col("first")), "Mon"), 7)
    return first.groupBy("subreddit", monday.alias("week")).agg(F.count(F.lit(1)).alias("new_authors"))


def subreddit_daily_rollup(posts_with_status: DataFrame, comments: DataFrame) -> DataFrame:
    """Per subreddit and UTC day: posts by status, comments, distinct authors of both, and the share of spam posts."""
    kinds = posts_with_status.select("subreddit", "created_utc", "author_fullname", "postStatus", "isPostSpam", F.lit(True).alias("is_post"))
    rows = kinds.unionByName(comments.select("subreddit", "created_utc", "author_fullname", F.lit(False).alias("is_post")), allowMissingColumns=True)
    statuses = {"active": "Active", "author_deleted": "AuthorDeleted", "self_deleted": "SelfDeleted", "mod_deleted": "ModDeleted", "auto_deleted": "AutoDeleted"}
    posts = F.count_if("is_post")
    return rows.where("subreddit is not null and created_utc is not null").groupBy("subreddit", timeparts.utc_date(F.col("created_utc")).alias("day")).agg(
        posts.alias("posts"), F.count_if(~F.col("is_post")).alias("comments"), F.count_distinct("author_fullname").alias("authors"),
        *(F.count_if(F.col("postStatus") == status).alias(name) for name, status in statuses.items()),
        F.try_divide(F.count_if(F.coalesce("isPostSpam", F.lit(False))), posts).alias("spam_share"),
    )


def subreddit_overlap(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Per pair of subreddits with a common author: members of each, of both, and the share of both in either.

    Moderator accounts are left out, as they write in many places by duty.  Authors with the same
    set of subreddits are counted together first, so pairs are formed once per set and not per author.
    """
    columns = ["subreddit", "author", "author_fullname"]
    moderator = F.coalesce(flags.by_auto_moderator(F.col("author")) | flags.by_mod_team(F.col("author")), F.lit(False))
    members = posts.select(*columns).unionByName(comments.select(*columns)).where(
        F.col("subreddit").isNotNull() & F.col("author_fullname").isNotNull() & ~moderator
    )
    places = members.groupBy("author_fullname").agg(F.sort_array(F.collect_set("subreddit")).alias("places"))
    sets = places.groupBy("places").agg(F.count(F.lit(1)).alias("authors"))
    later = F.expr("slice(places, position + 2, size(places))")
    pairs = (
        sets.select("places", "authors", F.posexplode("places").alias("position", "subreddit_a"))
        .select("authors", "subreddit_a", F.explode(F.concat(F.array("subreddit_a"), later)).alias("subreddit_b"))
        .groupBy("subreddit_a", "subreddit_b").agg(F.sum("authors").alias("shared"))
    )
    # A subreddit paired with itself counts its members.
    sizes = pairs.where("subreddit_a = subreddit_b")
    size_a = sizes.select("subreddit_a", F.col("shared").alias("authors_a"))
    size_b = sizes.select("subreddit_b", F.col("shared").alias("authors_b"))
    both = pairs.where("subreddit_a <> subreddit_b").join(size_a, "subreddit_a").join(size_b, "subreddit_b")
    either = F.col("authors_a") + F.col("authors_b") - F.col("shared")
    return both.select("subreddit_a", "subreddit_b", "authors_a", "authors_b", "shared", (F.col("shared") / either).alias("similarity"))
