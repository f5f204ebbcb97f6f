SELECT line_id,
       CASE WHEN (jv IS NOT NULL AND json_type(jv) = 'OBJECT') THEN CASE WHEN json_type(jv, '$.id') = 'VARCHAR' THEN json_extract_string(jv, '$.id') WHEN json_type(jv, '$.id') = 'NULL' THEN NULL ELSE CAST(json_extract(jv, '$.id') AS VARCHAR) END END AS id,
       CASE WHEN (jv IS NOT NULL AND json_type(jv) = 'OBJECT') THEN CASE WHEN json_type(jv, '$.body') = 'VARCHAR' THEN json_extract_string(jv, '$.body') WHEN json_type(jv, '$.body') = 'NULL' THEN NULL ELSE CAST(json_extract(jv, '$.body') AS VARCHAR) END END AS body,
       CASE WHEN (jv IS NOT NULL AND json_type(jv) = 'OBJECT') THEN CASE WHEN (json_type(jv, '$.created_utc') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(jv, '$.created_utc') AS BIGINT) IS NOT NULL) THEN CAST(json_extract(jv, '$.created_utc') AS BIGINT) END END AS created_utc,
       CASE WHEN (jv IS NOT NULL AND json_type(jv) = 'OBJECT') THEN CASE WHEN json_type(jv, '$.edited') = 'BOOLEAN' THEN CAST(json_extract(jv, '$.edited') AS BOOLEAN) END END AS edited,
       CASE WHEN (jv IS NOT NULL AND json_type(jv) = 'OBJECT') THEN CASE WHEN (json_type(jv, '$.score') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(jv, '$.score') AS INTEGER) IS NOT NULL) THEN CAST(json_extract(jv, '$.score') AS INTEGER) END END AS score,
       CASE WHEN (jv IS NOT NULL AND json_type(jv) = 'OBJECT') THEN CASE WHEN json_type(jv, '$.author') = 'VARCHAR' THEN json_extract_string(jv, '$.author') WHEN json_type(jv, '$.author') = 'NULL' THEN NULL ELSE CAST(json_extract(jv, '$.author') AS VARCHAR) END END AS author,
       CASE WHEN (jv IS NOT NULL AND json_type(jv) = 'OBJECT') THEN CASE WHEN json_type(jv, '$.author_fullname') = 'VARCHAR' THEN json_extract_string(jv, '$.author_fullname') WHEN json_type(jv, '$.author_fullname') = 'NULL' THEN NULL ELSE CAST(json_extract(jv, '$.author_fullname') AS VARCHAR) END END AS author_fullname,
       CASE WHEN (jv IS NOT NULL AND json_type(jv) = 'OBJECT') THEN CASE WHEN (json_type(jv, '$.author_created_utc') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(jv, '$.author_created_utc') AS BIGINT) IS NOT NULL) THEN CAST(json_extract(jv, '$.author_created_utc') AS BIGINT) END END AS author_created_utc,
       CASE WHEN (jv IS NOT NULL AND json_type(jv) = 'OBJECT') THEN CASE WHEN json_type(jv, '$.parent_id') = 'VARCHAR' THEN json_extract_string(jv, '$.parent_id') WHEN json_type(jv, '$.parent_id') = 'NULL' THEN NULL ELSE CAST(json_extract(jv, '$.parent_id') AS VARCHAR) END END AS parent_id,
       CASE WHEN (jv IS NOT NULL AND json_type(jv) = 'OBJECT') THEN CASE WHEN json_type(jv, '$.link_id') = 'VARCHAR' THEN json_extract_string(jv, '$.link_id') WHEN json_type(jv, '$.link_id') = 'NULL' THEN NULL ELSE CAST(json_extract(jv, '$.link_id') AS VARCHAR) END END AS link_id,
       CASE WHEN (jv IS NOT NULL AND json_type(jv) = 'OBJECT') THEN CASE WHEN json_type(jv, '$.is_submitter') = 'BOOLEAN' THEN CAST(json_extract(jv, '$.is_submitter') AS BOOLEAN) END END AS is_submitter,
       CASE WHEN (jv IS NOT NULL AND json_type(jv) = 'OBJECT') THEN CASE WHEN json_type(jv, '$.permalink') = 'VARCHAR' THEN json_extract_string(jv, '$.permalink') WHEN json_type(jv, '$.permalink') = 'NULL' THEN NULL ELSE CAST(json_extract(jv, '$.permalink') AS VARCHAR) END END AS permalink,
       CASE WHEN (jv IS NOT NULL AND json_type(jv) = 'OBJECT') THEN CASE WHEN json_type(jv, '$.subreddit') = 'VARCHAR' THEN json_extract_string(jv, '$.subreddit') WHEN json_type(jv, '$.subreddit') = 'NULL' THEN NULL ELSE CAST(json_extract(jv, '$.subreddit') AS VARCHAR) END END AS subreddit,
       CASE WHEN (jv IS NOT NULL AND json_type(jv) = 'OBJECT') THEN CASE WHEN json_type(jv, '$.subreddit_id') = 'VARCHAR' THEN json_extract_string(jv, '$.subreddit_id') WHEN json_type(jv, '$.subreddit_id') = 'NULL' THEN NULL ELSE CAST(json_extract(jv, '$.subreddit_id') AS VARCHAR) END END AS subreddit_id,
       CASE WHEN (jv IS NOT NULL AND json_type(jv) = 'OBJECT') THEN CASE WHEN json_type(jv, '$.subreddit_name_prefixed') = 'VARCHAR' THEN json_extract_string(jv, '$.subreddit_name_prefixed') WHEN json_type(jv, '$.subreddit_name_prefixed') = 'NULL' THEN NULL ELSE CAST(json_extract(jv, '$.subreddit_name_prefixed') AS VARCHAR) END END AS subreddit_name_prefixed,
       CASE WHEN (jv IS NOT NULL AND json_type(jv) = 'OBJECT') THEN CASE WHEN json_type(jv, '$.subreddit_type') = 'VARCHAR' THEN json_extract_string(jv, '$.subreddit_type') WHEN json_type(jv, '$.subreddit_type') = 'NULL' THEN NULL ELSE CAST(json_extract(jv, '$.subreddit_type') AS VARCHAR) END END AS subreddit_type,
       CASE WHEN (jv IS NOT NULL AND json_type(jv) = 'OBJECT') THEN CASE WHEN (json_type(jv, '$.total_awards_received') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(jv, '$.total_awards_received') AS INTEGER) IS NOT NULL) THEN CAST(json_extract(jv, '$.total_awards_received') AS INTEGER) END END AS total_awards_received,
       CASE WHEN (jv IS NOT NULL AND json_type(jv) = 'OBJECT') THEN CASE WHEN (json_type(jv, '$.controversiality') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(jv, '$.controversiality') AS INTEGER) IS NOT NULL) THEN CAST(json_extract(jv, '$.controversiality') AS INTEGER) END END AS controversiality,
       CASE WHEN (jv IS NOT NULL AND json_type(jv) = 'OBJECT') THEN CASE WHEN (json_type(jv, '$.retrieved_on') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(jv, '$.retrieved_on') AS BIGINT) IS NOT NULL) THEN CAST(json_extract(jv, '$.retrieved_on') AS BIGINT) END END AS retrieved_on,
       CASE WHEN (jv IS NOT NULL AND json_type(jv) = 'OBJECT') THEN CASE WHEN json_type(jv, '$.stickied') = 'BOOLEAN' THEN CAST(json_extract(jv, '$.stickied') AS BOOLEAN) END END AS stickied,
       CASE WHEN NOT (jv IS NOT NULL AND json_type(jv) = 'OBJECT') THEN line END AS corrupt
FROM (SELECT *, CASE WHEN json_valid(line) THEN line END AS jv FROM dump_lines) WHERE starts_with(file, 'RC_') AND NOT regexp_matches(line, '^\s*$')
