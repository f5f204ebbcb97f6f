WITH sc AS (SELECT *, make_timestamp(created_utc * 1000000) AS createdDate, (author = '[deleted]' AND author_fullname IS NULL) AS accDeleted, (body = '[removed]') AS cmtDeleted, regexp_replace(parent_id, '^t[13]_', '') AS parent_clean, regexp_replace(link_id, '^t3_', '') AS link_clean, suffix(lower(author), '-modteam') AS deleted_by_mod, (author = 'AutoModerator') AS deleted_by_auto FROM comments),
c AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY retrieved_on ASC NULLS LAST, id ASC NULLS FIRST, body ASC NULLS FIRST, created_utc ASC NULLS FIRST, edited ASC NULLS FIRST, score ASC NULLS FIRST, author ASC NULLS FIRST, author_fullname ASC NULLS FIRST, author_created_utc ASC NULLS FIRST, parent_id ASC NULLS FIRST, link_id ASC NULLS FIRST, is_submitter ASC NULLS FIRST, permalink ASC NULLS FIRST, subreddit ASC NULLS FIRST, subreddit_id ASC NULLS FIRST, subreddit_name_prefixed ASC NULLS FIRST, subreddit_type ASC NULLS FIRST, total_awards_received ASC NULLS FIRST, controversiality ASC NULLS FIRST, retrieved_on ASC NULLS FIRST, stickied ASC NULLS FIRST) AS rn FROM sc WHERE id IS NOT NULL) WHERE rn = 1)
SELECT id AS comment_key, body, permalink, edited, is_submitter, controversiality, parent_clean, link_clean,
       deleted_by_mod, deleted_by_auto FROM c
