SELECT CASE WHEN jv IS NOT NULL AND json_type(jv) = 'OBJECT' THEN CASE WHEN json_type(jv, '$.id') = 'VARCHAR' THEN json_extract_string(jv, '$.id') WHEN json_type(jv, '$.id') = 'NULL' THEN NULL ELSE CAST(json_extract(jv, '$.id') AS VARCHAR) END END AS id,
       CASE WHEN jv IS NOT NULL AND json_type(jv) = 'OBJECT' THEN CASE WHEN json_type(jv, '$.title') = 'VARCHAR' THEN json_extract_string(jv, '$.title') WHEN json_type(jv, '$.title') = 'NULL' THEN NULL ELSE CAST(json_extract(jv, '$.title') AS VARCHAR) END END AS title,
       CASE WHEN jv IS NOT NULL AND json_type(jv) = 'OBJECT' THEN CASE WHEN json_type(jv, '$.selftext') = 'VARCHAR' THEN json_extract_string(jv, '$.selftext') WHEN json_type(jv, '$.selftext') = 'NULL' THEN NULL ELSE CAST(json_extract(jv, '$.selftext') AS VARCHAR) END END AS selftext,
       CASE WHEN jv IS NOT NULL AND json_type(jv) = 'OBJECT' THEN CASE WHEN json_type(jv, '$.url') = 'VARCHAR' THEN json_extract_string(jv, '$.url') WHEN json_type(jv, '$.url') = 'NULL' THEN NULL ELSE CAST(json_extract(jv, '$.url') AS VARCHAR) END END AS url,
       CASE WHEN jv IS NOT NULL AND json_type(jv) = 'OBJECT' THEN CASE WHEN json_type(jv, '$.permalink') = 'VARCHAR' THEN json_extract_string(jv, '$.permalink') WHEN json_type(jv, '$.permalink') = 'NULL' THEN NULL ELSE CAST(json_extract(jv, '$.permalink') AS VARCHAR) END END AS permalink,
       CASE WHEN jv IS NOT NULL AND json_type(jv) = 'OBJECT' THEN CASE WHEN json_type(jv, '$.domain') = 'VARCHAR' THEN json_extract_string(jv, '$.domain') WHEN json_type(jv, '$.domain') = 'NULL' THEN NULL ELSE CAST(json_extract(jv, '$.domain') AS VARCHAR) END END AS domain,
       CASE WHEN jv IS NOT NULL AND json_type(jv) = 'OBJECT' THEN CASE WHEN json_type(jv, '$.post_hint') = 'VARCHAR' THEN json_extract_string(jv, '$.post_hint') WHEN json_type(jv, '$.post_hint') = 'NULL' THEN NULL ELSE CAST(json_extract(jv, '$.post_hint') AS VARCHAR) END END AS post_hint,
       CASE WHEN jv IS NOT NULL AND json_type(jv) = 'OBJECT' THEN CASE WHEN json_type(jv, '$.author') = 'VARCHAR' THEN json_extract_string(jv, '$.author') WHEN json_type(jv, '$.author') = 'NULL' THEN NULL ELSE CAST(json_extract(jv, '$.author') AS VARCHAR) END END AS author,
       CASE WHEN jv IS NOT NULL AND json_type(jv) = 'OBJECT' THEN CASE WHEN json_type(jv, '$.author_fullname') = 'VARCHAR' THEN json_extract_string(jv, '$.author_fullname') WHEN json_type(jv, '$.author_fullname') = 'NULL' THEN NULL ELSE CAST(json_extract(jv, '$.author_fullname') AS VARCHAR) END END AS author_fullname,
       CASE WHEN jv IS NOT NULL AND json_type(jv) = 'OBJECT' THEN CASE WHEN (json_type(jv, '$.created_utc') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(jv, '$.created_utc') AS BIGINT) IS NOT NULL) THEN CAST(json_extract(jv, '$.created_utc') AS BIGINT) END END AS created_utc,
       CASE WHEN jv IS NOT NULL AND json_type(jv) = 'OBJECT' THEN CASE WHEN json_type(jv, '$.subreddit') = 'VARCHAR' THEN json_extract_string(jv, '$.subreddit') WHEN json_type(jv, '$.subreddit') = 'NULL' THEN NULL ELSE CAST(json_extract(jv, '$.subreddit') AS VARCHAR) END END AS subreddit,
       CASE WHEN jv IS NOT NULL AND json_type(jv) = 'OBJECT' THEN CASE WHEN json_type(jv, '$.subreddit_id') = 'VARCHAR' THEN json_extract_string(jv, '$.subreddit_id') WHEN json_type(jv, '$.subreddit_id') = 'NULL' THEN NULL ELSE CAST(json_extract(jv, '$.subreddit_id') AS VARCHAR) END END AS subreddit_id,
       CASE WHEN jv IS NOT NULL AND json_type(jv) = 'OBJECT' THEN CASE WHEN json_type(jv, '$.subreddit_name_prefixed') = 'VARCHAR' THEN json_extract_string(jv, '$.subreddit_name_prefixed') WHEN json_type(jv, '$.subreddit_name_prefixed') = 'NULL' THEN NULL ELSE CAST(json_extract(jv, '$.subreddit_name_prefixed') AS VARCHAR) END END AS subreddit_name_prefixed,
       CASE WHEN jv IS NOT NULL AND json_type(jv) = 'OBJECT' THEN CASE WHEN json_type(jv, '$.subreddit_type') = 'VARCHAR' THEN json_extract_string(jv, '$.subreddit_type') WHEN json_type(jv, '$.subreddit_type') = 'NULL' THEN NULL ELSE CAST(json_extract(jv, '$.subreddit_type') AS VARCHAR) END END AS subreddit_type,
       CASE WHEN jv IS NOT NULL AND json_type(jv) = 'OBJECT' THEN CASE WHEN (json_type(jv, '$.subreddit_subscribers') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(jv, '$.subreddit_subscribers') AS INTEGER) IS NOT NULL) THEN CAST(json_extract(jv, '$.subreddit_subscribers') AS INTEGER) END END AS subreddit_subscribers,
       CASE WHEN jv IS NOT NULL AND json_type(jv) = 'OBJECT' THEN CASE WHEN (json_type(jv, '$.score') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(jv, '$.score') AS INTEGER) IS NOT NULL) THEN CAST(json_extract(jv, '$.score') AS INTEGER) END END AS score,
       CASE WHEN jv IS NOT NULL AND json_type(jv) = 'OBJECT' THEN CASE WHEN (json_type(jv, '$.num_comments') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(jv, '$.num_comments') AS INTEGER) IS NOT NULL) THEN CAST(json_extract(jv, '$.num_comments') AS INTEGER) END END AS num_comments,
       CASE WHEN jv IS NOT NULL AND json_type(jv) = 'OBJECT' THEN CASE WHEN (json_type(jv, '$.total_awards_received') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(jv, '$.total_awards_received') AS INTEGER) IS NOT NULL) THEN CAST(json_extract(jv, '$.total_awards_received') AS INTEGER) END END AS total_awards_received,
       CASE WHEN jv IS NOT NULL AND json_type(jv) = 'OBJECT' THEN CASE WHEN json_type(jv, '$.edited') = 'BOOLEAN' THEN CAST(json_extract(jv, '$.edited') AS BOOLEAN) END END AS edited,
       CASE WHEN jv IS NOT NULL AND json_type(jv) = 'OBJECT' THEN CASE WHEN json_type(jv, '$.locked') = 'BOOLEAN' THEN CAST(json_extract(jv, '$.locked') AS BOOLEAN) END END AS locked,
       CASE WHEN jv IS NOT NULL AND json_type(jv) = 'OBJECT' THEN CASE WHEN json_type(jv, '$.spoiler') = 'BOOLEAN' THEN CAST(json_extract(jv, '$.spoiler') AS BOOLEAN) END END AS spoiler,
       CASE WHEN jv IS NOT NULL AND json_type(jv) = 'OBJECT' THEN CASE WHEN json_type(jv, '$.over_18') = 'BOOLEAN' THEN CAST(json_extract(jv, '$.over_18') AS BOOLEAN) END END AS over_18,
       CASE WHEN jv IS NOT NULL AND json_type(jv) = 'OBJECT' THEN CASE WHEN json_type(jv, '$.stickied') = 'BOOLEAN' THEN CAST(json_extract(jv, '$.stickied') AS BOOLEAN) END END AS stickied,
       CASE WHEN jv IS NOT NULL AND json_type(jv) = 'OBJECT' THEN CASE WHEN (json_type(jv, '$.retrieved_on') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(jv, '$.retrieved_on') AS BIGINT) IS NOT NULL) THEN CAST(json_extract(jv, '$.retrieved_on') AS BIGINT) END END AS retrieved_on,
       CASE WHEN jv IS NOT NULL AND json_type(jv) = 'OBJECT' THEN CASE WHEN json_type(jv, '$.is_original_content') = 'BOOLEAN' THEN CAST(json_extract(jv, '$.is_original_content') AS BOOLEAN) END END AS is_original_content,
       CASE WHEN jv IS NOT NULL AND json_type(jv) = 'OBJECT' THEN CASE WHEN json_type(jv, '$.link_flair_text') = 'VARCHAR' THEN json_extract_string(jv, '$.link_flair_text') WHEN json_type(jv, '$.link_flair_text') = 'NULL' THEN NULL ELSE CAST(json_extract(jv, '$.link_flair_text') AS VARCHAR) END END AS link_flair_text
FROM (SELECT *, CASE WHEN json_valid(value) THEN value END AS jv FROM topic_log) WHERE topic = 'forum_posts'
