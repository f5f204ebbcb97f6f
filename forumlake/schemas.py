"""Declared schemas of the forum records and of the message log.

Every field is nullable: the feeds deliver partial and mistyped records, and
a field that cannot be read becomes null rather than dropping the record.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 26 post fields, in schema order.
POST_FIELDS: list[tuple[str, T.DataType]] = [
    ("id", T.StringType()),
    ("title", T.StringType()),
    ("selftext", T.StringType()),
    ("url", T.StringType()),
    ("permalink", T.StringType()),
    ("domain", T.StringType()),
    ("post_hint", T.StringType()),
    ("author", T.StringType()),
    ("author_fullname", T.StringType()),
    ("created_utc", T.LongType()),
    ("subreddit", T.StringType()),
    ("subreddit_id", T.StringType()),
    ("subreddit_name_prefixed", T.StringType()),
    ("subreddit_type", T.StringType()),
    ("subreddit_subscribers", T.IntegerType()),
    ("score", T.IntegerType()),
    ("num_comments", T.IntegerType()),
    ("total_awards_received", T.IntegerType()),
    ("edited", T.BooleanType()),
    ("locked", T.BooleanType()),
    ("spoiler", T.BooleanType()),
    ("over_18", T.BooleanType()),
    ("stickied", T.BooleanType()),
    ("retrieved_on", T.LongType()),
    ("is_original_content", T.BooleanType()),
    ("link_flair_text", T.StringType()),
]

# The 20 comment fields, in schema order.
COMMENT_FIELDS: list[tuple[str, T.DataType]] = [
    ("id", T.StringType()),
    ("body", T.StringType()),
    ("created_utc", T.LongType()),
    ("edited", T.BooleanType()),
    ("score", T.IntegerType()),
    ("author", T.StringType()),
    ("author_fullname", T.StringType()),
    ("author_created_utc", T.LongType()),
    ("parent_id", T.StringType()),
    ("link_id", T.StringType()),
    ("is_submitter", T.BooleanType()),
    ("permalink", T.StringType()),
    ("subreddit", T.StringType()),
    ("subreddit_id", T.StringType()),
    ("subreddit_name_prefixed", T.StringType()),
    ("subreddit_type", T.StringType()),
    ("total_awards_received", T.IntegerType()),
    ("controversiality", T.IntegerType()),
    ("retrieved_on", T.LongType()),
    ("stickied", T.BooleanType()),
]


def struct_of(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


POST_SCHEMA = struct_of(POST_FIELDS)
COMMENT_SCHEMA = struct_of(COMMENT_FIELDS)
POST_COLUMNS = [name for name, _ in POST_FIELDS]
COMMENT_COLUMNS = [name for name, _ in COMMENT_FIELDS]

# A message as a topic delivers it (the shape of a Kafka record, with text key and value).
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("key", T.StringType(), True),
        T.StructField("value", T.StringType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
    ]
)

# Topic names of the two record kinds.
POST_TOPIC = "forum_posts"
COMMENT_TOPIC = "forum_comments"

# Fields per record kind, keyed the way staging collections and dump files name them.
FIELDS_BY_KIND = {"posts": POST_FIELDS, "comments": COMMENT_FIELDS}
TOPIC_BY_KIND = {"posts": POST_TOPIC, "comments": COMMENT_TOPIC}
