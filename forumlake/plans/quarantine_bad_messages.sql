SELECT topic, "partition", "offset", reason, field FROM (
  SELECT topic, "partition", "offset",
    CASE WHEN NOT (jv IS NOT NULL AND json_type(jv) = 'OBJECT') THEN 'malformed' WHEN (CASE WHEN json_type(jv, '$.created_utc') IS NOT NULL AND json_type(jv, '$.created_utc') <> 'NULL' AND NOT (json_type(jv, '$.created_utc') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(jv, '$.created_utc') AS BIGINT) IS NOT NULL) THEN 'created_utc'
      WHEN json_type(jv, '$.subreddit_subscribers') IS NOT NULL AND json_type(jv, '$.subreddit_subscribers') <> 'NULL' AND NOT (json_type(jv, '$.subreddit_subscribers') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(jv, '$.subreddit_subscribers') AS INTEGER) IS NOT NULL) THEN 'subreddit_subscribers'
      WHEN json_type(jv, '$.score') IS NOT NULL AND json_type(jv, '$.score') <> 'NULL' AND NOT (json_type(jv, '$.score') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(jv, '$.score') AS INTEGER) IS NOT NULL) THEN 'score'
      WHEN json_type(jv, '$.num_comments') IS NOT NULL AND json_type(jv, '$.num_comments') <> 'NULL' AND NOT (json_type(jv, '$.num_comments') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(jv, '$.num_comments') AS INTEGER) IS NOT NULL) THEN 'num_comments'
      WHEN json_type(jv, '$.total_awards_received') IS NOT NULL AND json_type(jv, '$.total_awards_received') <> 'NULL' AND NOT (json_type(jv, '$.total_awards_received') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(jv, '$.total_awards_received') AS INTEGER) IS NOT NULL) THEN 'total_awards_received'
      WHEN json_type(jv, '$.edited') IS NOT NULL AND json_type(jv, '$.edited') <> 'NULL' AND NOT json_type(jv, '$.edited') = 'BOOLEAN' THEN 'edited'
      WHEN json_type(jv, '$.locked') IS NOT NULL AND json_type(jv, '$.locked') <> 'NULL' AND NOT json_type(jv, '$.locked') = 'BOOLEAN' THEN 'locked'
      WHEN json_type(jv, '$.spoiler') IS NOT NULL AND json_type(jv, '$.spoiler') <> 'NULL' AND NOT json_type(jv, '$.spoiler') = 'BOOLEAN' THEN 'spoiler'
      WHEN json_type(jv, '$.over_18') IS NOT NULL AND json_type(jv, '$.over_18') <> 'NULL' AND NOT json_type(jv, '$.over_18') = 'BOOLEAN' THEN 'over_18'
      WHEN json_type(jv, '$.stickied') IS NOT NULL AND json_type(jv, '$.stickied') <> 'NULL' AND NOT json_type(jv, '$.stickied') = 'BOOLEAN' THEN 'stickied'
      WHEN json_type(jv, '$.retrieved_on') IS NOT NULL AND json_type(jv, '$.retrieved_on') <> 'NULL' AND NOT (json_type(jv, '$.retrieved_on') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(jv, '$.retrieved_on') AS BIGINT) IS NOT NULL) THEN 'retrieved_on'
      WHEN json_type(jv, '$.is_original_content') IS NOT NULL AND json_type(jv, '$.is_original_content') <> 'NULL' AND NOT json_type(jv, '$.is_original_content') = 'BOOLEAN' THEN 'is_original_content' END) IS NOT NULL THEN 'mistyped' END AS reason,
    CASE WHEN (jv IS NOT NULL AND json_type(jv) = 'OBJECT') THEN (CASE WHEN json_type(jv, '$.created_utc') IS NOT NULL AND json_type(jv, '$.created_utc') <> 'NULL' AND NOT (json_type(jv, '$.created_utc') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(jv, '$.created_utc') AS BIGINT) IS NOT NULL) THEN 'created_utc'
      WHEN json_type(jv, '$.subreddit_subscribers') IS NOT NULL AND json_type(jv, '$.subreddit_subscribers') <> 'NULL' AND NOT (json_type(jv, '$.subreddit_subscribers') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(jv, '$.subreddit_subscribers') AS INTEGER) IS NOT NULL) THEN 'subreddit_subscribers'
      WHEN json_type(jv, '$.score') IS NOT NULL AND json_type(jv, '$.score') <> 'NULL' AND NOT (json_type(jv, '$.score') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(jv, '$.score') AS INTEGER) IS NOT NULL) THEN 'score'
      WHEN json_type(jv, '$.num_comments') IS NOT NULL AND json_type(jv, '$.num_comments') <> 'NULL' AND NOT (json_type(jv, '$.num_comments') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(jv, '$.num_comments') AS INTEGER) IS NOT NULL) THEN 'num_comments'
      WHEN json_type(jv, '$.total_awards_received') IS NOT NULL AND json_type(jv, '$.total_awards_received') <> 'NULL' AND NOT (json_type(jv, '$.total_awards_received') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(jv, '$.total_awards_received') AS INTEGER) IS NOT NULL) THEN 'total_awards_received'
      WHEN json_type(jv, '$.edited') IS NOT NULL AND json_type(jv, '$.edited') <> 'NULL' AND NOT json_type(jv, '$.edited') = 'BOOLEAN' THEN 'edited'
      WHEN json_type(jv, '$.locked') IS NOT NULL AND json_type(jv, '$.locked') <> 'NULL' AND NOT json_type(jv, '$.locked') = 'BOOLEAN' THEN 'locked'
      WHEN json_type(jv, '$.spoiler') IS NOT NULL AND json_type(jv, '$.spoiler') <> 'NULL' AND NOT json_type(jv, '$.spoiler') = 'BOOLEAN' THEN 'spoiler'
      WHEN json_type(jv, '$.over_18') IS NOT NULL AND json_type(jv, '$.over_18') <> 'NULL' AND NOT json_type(jv, '$.over_18') = 'BOOLEAN' THEN 'over_18'
      WHEN json_type(jv, '$.stickied') IS NOT NULL AND json_type(jv, '$.stickied') <> 'NULL' AND NOT json_type(jv, '$.stickied') = 'BOOLEAN' THEN 'stickied'
      WHEN json_type(jv, '$.retrieved_on') IS NOT NULL AND json_type(jv, '$.retrieved_on') <> 'NULL' AND NOT (json_type(jv, '$.retrieved_on') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(jv, '$.retrieved_on') AS BIGINT) IS NOT NULL) THEN 'retrieved_on'
      WHEN json_type(jv, '$.is_original_content') IS NOT NULL AND json_type(jv, '$.is_original_content') <> 'NULL' AND NOT json_type(jv, '$.is_original_content') = 'BOOLEAN' THEN 'is_original_content' END) END AS field
  FROM (SELECT *, CASE WHEN json_valid(value) THEN value END AS jv FROM topic_log) WHERE topic = 'forum_posts') WHERE reason IS NOT NULL
UNION ALL
SELECT topic, "partition", "offset", reason, field FROM (
  SELECT topic, "partition", "offset",
    CASE WHEN NOT (jv IS NOT NULL AND json_type(jv) = 'OBJECT') THEN 'malformed' WHEN (CASE WHEN json_type(jv, '$.created_utc') IS NOT NULL AND json_type(jv, '$.created_utc') <> 'NULL' AND NOT (json_type(jv, '$.created_utc') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(jv, '$.created_utc') AS BIGINT) IS NOT NULL) THEN 'created_utc'
      WHEN json_type(jv, '$.edited') IS NOT NULL AND json_type(jv, '$.edited') <> 'NULL' AND NOT json_type(jv, '$.edited') = 'BOOLEAN' THEN 'edited'
      WHEN json_type(jv, '$.score') IS NOT NULL AND json_type(jv, '$.score') <> 'NULL' AND NOT (json_type(jv, '$.score') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(jv, '$.score') AS INTEGER) IS NOT NULL) THEN 'score'
      WHEN json_type(jv, '$.author_created_utc') IS NOT NULL AND json_type(jv, '$.author_created_utc') <> 'NULL' AND NOT (json_type(jv, '$.author_created_utc') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(jv, '$.author_created_utc') AS BIGINT) IS NOT NULL) THEN 'author_created_utc'
      WHEN json_type(jv, '$.is_submitter') IS NOT NULL AND json_type(jv, '$.is_submitter') <> 'NULL' AND NOT json_type(jv, '$.is_submitter') = 'BOOLEAN' THEN 'is_submitter'
      WHEN json_type(jv, '$.total_awards_received') IS NOT NULL AND json_type(jv, '$.total_awards_received') <> 'NULL' AND NOT (json_type(jv, '$.total_awards_received') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(jv, '$.total_awards_received') AS INTEGER) IS NOT NULL) THEN 'total_awards_received'
      WHEN json_type(jv, '$.controversiality') IS NOT NULL AND json_type(jv, '$.controversiality') <> 'NULL' AND NOT (json_type(jv, '$.controversiality') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(jv, '$.controversiality') AS INTEGER) IS NOT NULL) THEN 'controversiality'
      WHEN json_type(jv, '$.retrieved_on') IS NOT NULL AND json_type(jv, '$.retrieved_on') <> 'NULL' AND NOT (json_type(jv, '$.retrieved_on') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(jv, '$.retrieved_on') AS BIGINT) IS NOT NULL) THEN 'retrieved_on'
      WHEN json_type(jv, '$.stickied') IS NOT NULL AND json_type(jv, '$.stickied') <> 'NULL' AND NOT json_type(jv, '$.stickied') = 'BOOLEAN' THEN 'stickied' END) IS NOT NULL THEN 'mistyped' END AS reason,
    CASE WHEN (jv IS NOT NULL AND json_type(jv) = 'OBJECT') THEN (CASE WHEN json_type(jv, '$.created_utc') IS NOT NULL AND json_type(jv, '$.created_utc') <> 'NULL' AND NOT (json_type(jv, '$.created_utc') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(jv, '$.created_utc') AS BIGINT) IS NOT NULL) THEN 'created_utc'
      WHEN json_type(jv, '$.edited') IS NOT NULL AND json_type(jv, '$.edited') <> 'NULL' AND NOT json_type(jv, '$.edited') = 'BOOLEAN' THEN 'edited'
      WHEN json_type(jv, '$.score') IS NOT NULL AND json_type(jv, '$.score') <> 'NULL' AND NOT (json_type(jv, '$.score') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(jv, '$.score') AS INTEGER) IS NOT NULL) THEN 'score'
      WHEN json_type(jv, '$.author_created_utc') IS NOT NULL AND json_type(jv, '$.author_created_utc') <> 'NULL' AND NOT (json_type(jv, '$.author_created_utc') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(jv, '$.author_created_utc') AS BIGINT) IS NOT NULL) THEN 'author_created_utc'
      WHEN json_type(jv, '$.is_submitter') IS NOT NULL AND json_type(jv, '$.is_submitter') <> 'NULL' AND NOT json_type(jv, '$.is_submitter') = 'BOOLEAN' THEN 'is_submitter'
      WHEN json_type(jv, '$.total_awards_received') IS NOT NULL AND json_type(jv, '$.total_awards_received') <> 'NULL' AND NOT (json_type(jv, '$.total_awards_received') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(jv, '$.total_awards_received') AS INTEGER) IS NOT NULL) THEN 'total_awards_received'
      WHEN json_type(jv, '$.controversiality') IS NOT NULL AND json_type(jv, '$.controversiality') <> 'NULL' AND NOT (json_type(jv, '$.controversiality') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(jv, '$.controversiality') AS INTEGER) IS NOT NULL) THEN 'controversiality'
      WHEN json_type(jv, '$.retrieved_on') IS NOT NULL AND json_type(jv, '$.retrieved_on') <> 'NULL' AND NOT (json_type(jv, '$.retrieved_on') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(jv, '$.retrieved_on') AS BIGINT) IS NOT NULL) THEN 'retrieved_on'
      WHEN json_type(jv, '$.stickied') IS NOT NULL AND json_type(jv, '$.stickied') <> 'NULL' AND NOT json_type(jv, '$.stickied') = 'BOOLEAN' THEN 'stickied' END) END AS field
  FROM (SELECT *, CASE WHEN json_valid(value) THEN value END AS jv FROM topic_log) WHERE topic = 'forum_comments') WHERE reason IS NOT NULL
