"""Lake setup, the full batch refresh, published views and ad-hoc SQL.

Databases and tables are registered in the session catalog as external
Parquet tables over the lake folders, so analysts can query every layer with
Spark SQL by name.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forumlake.functions.sentiment import DEFAULT_SCORER
from forumlake.operators import dimensions as dims
from forumlake.operators import facts, moderation
from forumlake.operators.dedup import first_delivery
from forumlake.operators.silver import silver_comments, silver_posts
from forumlake.plans import refine
from forumlake.plans.lake import Lake
from forumlake.plans.scoring import folder_scorer
from forumlake.sources.tables import read_comments, read_posts, table_path

LAYERS = ["bronze", "silver", "gold"]

# Typed gold tables, in column order.
GOLD_TABLES: dict[str, list[tuple[str, str]]] = {
    "dim_sentiment": [("sentiment_label", "STRING"), ("sentiment_key", "BIGINT")],
    "dim_time": [("time_key", "TIMESTAMP"), ("year", "INT"), ("month", "INT"), ("day", "INT"), ("hour", "INT"),
                 ("minute", "INT"), ("second", "INT"), ("day_of_week", "INT")],
    "dim_author": [("author", "STRING"), ("author_key", "STRING")],
    "dim_subreddit": [("subreddit_key", "STRING"), ("subreddit", "STRING"), ("subreddit_name_prefixed", "STRING"),
                      ("subreddit_type", "STRING")],
    "dim_post_type": [("post_hint", "STRING"), ("postType_key", "STRING")],
    "dim_post": [("post_key", "STRING"), ("title", "STRING"), ("body", "STRING"), ("permalink", "STRING"),
                 ("url", "STRING"), ("domain", "STRING"), ("edited", "BOOLEAN"), ("locked", "BOOLEAN"),
                 ("spoiler", "BOOLEAN"), ("over_18", "BOOLEAN"), ("stickied", "BOOLEAN"),
                 ("is_original_content", "BOOLEAN"), ("link_flair_text", "STRING"), ("accDeleted", "BOOLEAN"),
                 ("isPostSpam", "BOOLEAN"), ("matchPercent", "DOUBLE"), ("postDeleted", "BOOLEAN")],
    "dim_comment": [("comment_key", "STRING"), ("body", "STRING"), ("permalink", "STRING"), ("edited", "BOOLEAN"),
                    ("is_submitter", "BOOLEAN"), ("controversiality", "INT"), ("parent_clean", "STRING"),
                    ("link_clean", "STRING"), ("deleted_by_mod", "BOOLEAN"), ("deleted_by_auto", "BOOLEAN")],
    "fact_posts": [("post_key", "STRING"), ("time_key", "TIMESTAMP"), ("sentiment_key", "BIGINT"),
                   ("author_key", "STRING"), ("subreddit_key", "STRING"), ("postType_key", "STRING"),
                   ("score", "INT"), ("num_comments", "INT"), ("total_awards_received", "INT"),
                   ("subreddit_subscribers", "INT"), ("postStatus", "STRING"), ("id", "STRING")],
    "fact_comments": [("comment_key", "STRING"), ("time_key", "TIMESTAMP"), ("author_key", "STRING"),
                      ("sentiment_key", "BIGINT"), ("subreddit_key", "STRING"), ("post_key", "STRING"),
                      ("score", "INT"), ("controversiality", "INT"), ("total_awards_received", "INT"),
                      ("id", "STRING")],
}

# Dashboard type of each column type: text, whole numbers, fractions, flags and times.
BI_TYPES = {
    "STRING": "STRING", "INT": "BIGINT", "BIGINT": "BIGINT", "DOUBLE": "DOUBLE", "FLOAT": "DOUBLE",
    "DECIMAL": "DOUBLE", "BOOLEAN": "BOOLEAN", "TIMESTAMP": "TIMESTAMP", "DATE": "TIMESTAMP",
}


def database(lake: Lake, layer: str) -> str:
    return f"{lake.database_prefix}{layer}"


def create_layers(lake: Lake) -> None:
    """Create the three databases and the typed gold tables, where absent."""
    spark = lake.spark
    for layer in LAYERS:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database(lake, layer)} LOCATION '{lake.root}/{layer}'")
    for table, columns in GOLD_TABLES.items():
        cols = ", ".join(f"`{name}` {dtype}" for name, dtype in columns)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {database(lake, 'gold')}.{table} ({cols}, origin STRING, batch_id INT) "
            f"USING parquet PARTITIONED BY (origin, batch_id) LOCATION '{lake.path('gold', table)}' "
            f"OPTIONS (compression 'zstd')"
        )


def refresh_catalog(lake: Lake) -> None:
    """Make the catalog see partitions written since the last refresh."""
    for table in GOLD_TABLES:
        lake.spark.sql(f"ALTER TABLE {database(lake, 'gold')}.{table} RECOVER PARTITIONS")


def refresh(lake: Lake, posts: DataFrame, comments: DataFrame, batch_id: int = 0, scorer=None) -> DataFrame:
    """Build silver, then the seven dimensions, then both facts, from a batch of bronze rows.

    Only the batch's own rows are worked through; what earlier batches stored is looked up by key.
    Every table is written as partition ``batch_id``; running the same load
    again (or after a stop) rewrites the same partitions, so counts stay the
    same and nothing is duplicated.  Returns rows written per table.
    """
    scorer = scorer or DEFAULT_SCORER
    create_layers(lake)
    lake.write_batch("silver", "posts", silver_posts(posts), batch_id)
    lake.write_batch("silver", "comments", silver_comments(comments), batch_id)
    sp = lake.batch("silver", "posts", batch_id)
    sc = lake.batch("silver", "comments", batch_id)
    chosen_posts = first_delivery(sp).checkpoint()
    chosen_comments = first_delivery(sc).checkpoint()

    lake.extend("dim_time", dims.dim_time(sp, sc), "time_key", batch_id)
    lake.extend("dim_author", dims.dim_author(sp, sc), "author_key", batch_id)
    lake.extend("dim_subreddit", dims.dim_subreddit(sp), "subreddit_key", batch_id)
    lake.extend("dim_post_type", dims.dim_post_type(sp), "post_hint", batch_id)
    lake.write_batch("gold", "dim_sentiment", dims.dim_sentiment(lake.spark), batch_id)
    lake.extend("dim_post", dims.dim_post(chosen_posts, chosen=True), "post_key", batch_id)
    lake.extend("dim_comment", dims.dim_comment(chosen_comments, chosen=True), "comment_key", batch_id)

    subreddits = lake.read("gold", "dim_subreddit")
    moderated = moderation.moderated_posts(lake.read("silver", "comments"))
    lake.append_new("fact_posts", facts.fact_posts(chosen_posts, subreddits, moderated, scorer), "post_key", batch_id)
    post_keys = lake.read("gold", "dim_post").select("post_key")
    lake.append_new(
        "fact_comments", facts.fact_comments(chosen_comments, subreddits, post_keys, scorer), "comment_key", batch_id
    )
    refresh_catalog(lake)

    written = [("silver_posts", "silver", "posts"), ("silver_comments", "silver", "comments")] + [
        (t, "gold", t) for t in ["dim_time", "dim_author", "dim_subreddit", "dim_post_type", "dim_sentiment",
                                 "dim_post", "dim_comment", "fact_posts", "fact_comments"]
    ]
    counts = None
    for name, layer, table in written:
        part = lake.read(layer, table).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        counts = part if counts is None else counts.unionByName(part)
    return counts


def publish_views(lake: Lake) -> DataFrame:
    """Create or replace ``<table>_view`` for every gold table and list its columns
    with dashboard type and time flag."""
    spark = lake.spark
    gold = database(lake, "gold")
    rows = []
    for table, columns in GOLD_TABLES.items():
        cols = ", ".join(f"`{name}`" for name, _ in columns)
        spark.sql(f"CREATE OR REPLACE VIEW {gold}.{table}_view AS SELECT {cols} FROM {gold}.{table}")
        for position, field in enumerate(spark.table(f"{gold}.{table}_view").schema.fields, start=1):
            sql_type = field.dataType.simpleString().upper()
            base = "DECIMAL" if sql_type.startswith("DECIMAL") else sql_type
            bi = BI_TYPES.get(base, "STRING")
            rows.append((f"{table}_view", field.name, position, bi, bi == "TIMESTAMP"))
    schema = T.StructType(
        [
            T.StructField("view_name", T.StringType()),
            T.StructField("column_name", T.StringType()),
            T.StructField("position", T.IntegerType()),
            T.StructField("bi_type", T.StringType()),
            T.StructField("is_time", T.BooleanType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def gold_sql(lake: Lake, sql: str) -> DataFrame:
    """Run analyst SQL with every table of an existing lake available by its plain name
    (``bronze_posts``, ``silver_comments`` and so on, gold tables and ``<table>_view``)."""
    names = {f"{layer}_{table}": (layer, table) for layer in ("bronze", "silver") for table in ("posts", "comments")}
    names |= {table: ("gold", table) for table in GOLD_TABLES}
    return _ask(lake.spark, {name: lake.read(*place) for name, place in names.items() if lake.stored(*place) is not None}, sql)


def _ask(spark: SparkSession, tables: dict[str, DataFrame], sql: str) -> DataFrame:
    for name, rows in tables.items():
        rows.createOrReplaceTempView(name)
        if name in GOLD_TABLES:
            rows.createOrReplaceTempView(f"{name}_view")
    return spark.sql(sql)


def folder_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The tables of all layers over a folder's posts and comments, none of them computed before a query needs it."""
    posts, comments = read_posts(spark, data_dir), read_comments(spark, data_dir)
    sp, sc = silver_posts(posts), silver_comments(comments)
    return {
        "bronze_posts": posts, "bronze_comments": comments, "silver_posts": sp, "silver_comments": sc,
        "dim_time": dims.dim_time(sp, sc), "dim_author": dims.dim_author(sp, sc), "dim_subreddit": dims.dim_subreddit(sp),
        "dim_post_type": dims.dim_post_type(sp), "dim_sentiment": dims.dim_sentiment(spark), "dim_post": dims.dim_post(sp),
        "dim_comment": dims.dim_comment(sc), "fact_posts": refine.fact_post_table(spark, data_dir), "fact_comments": refine.fact_comment_table(spark, data_dir),
    }


def lake_with_catalog(spark: SparkSession, name: str) -> Lake:
    lake = Lake.fresh(spark, name)
    lake.database_prefix = "fl_" + lake.root.rsplit("-", 1)[-1] + "_"
    return lake


def create_layers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the databases and typed tables, with the folder's records as bronze; rows per table of each layer."""
    lake = lake_with_catalog(spark, "layers")
    create_layers(lake)
    for table in ("posts", "comments"):
        spark.sql(f"CREATE OR REPLACE VIEW {database(lake, 'bronze')}.{table} AS SELECT * FROM parquet.`{table_path(data_dir, table)}`")
    names = [("bronze", "posts"), ("bronze", "comments"), *(("gold", table) for table in GOLD_TABLES)]
    counts = [spark.table(f"{database(lake, layer)}.{table}").agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(layer).alias("layer"), F.lit(table).alias("table_name"), "row_count") for layer, table in names]
    return reduce(DataFrame.unionByName, counts)


def refresh_all_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entry point: set up a fresh lake and build silver, dimensions and facts
    from the bronze tables; rows per written table."""
    lake = lake_with_catalog(spark, "refresh")
    return refresh(lake, read_posts(spark, data_dir), read_comments(spark, data_dir), scorer=folder_scorer(spark, data_dir))


def publish_views_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one view per gold table of a new lake, with its column listing; the tables may be filled later."""
    lake = lake_with_catalog(spark, "views")
    create_layers(lake)
    return publish_views(lake)


# Ad-hoc question answered by the gold SQL job: posts and mean score per subreddit and status.
STATUS_BY_SUBREDDIT_SQL = """
SELECT s.subreddit, f.postStatus, count(*) AS posts, avg(f.score) AS mean_score
FROM fact_posts_view f LEFT JOIN dim_subreddit_view s ON f.subreddit_key = s.subreddit_key
GROUP BY s.subreddit, f.postStatus
"""


def gold_sql_job(spark: SparkSession, data_dir: str, sql: str = STATUS_BY_SUBREDDIT_SQL) -> DataFrame:
    """Answer an analyst question with SQL over all layers of a folder; only what it asks for is computed.

    Use ``gold_sql`` for a lake that is stored already.
    """
    return _ask(spark, folder_tables(spark, data_dir), sql)
