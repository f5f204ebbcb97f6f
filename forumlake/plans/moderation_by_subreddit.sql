WITH sc AS (SELECT *, make_timestamp(created_utc * 1000000) AS createdDate, (author = '[deleted]' AND author_fullname IS NULL) AS accDeleted, (body = '[removed]') AS cmtDeleted, regexp_replace(parent_id, '^t[13]_', '') AS parent_clean, regexp_replace(link_id, '^t3_', '') AS link_clean, suffix(lower(author), '-modteam') AS deleted_by_mod, (author = 'AutoModerator') AS deleted_by_auto FROM comments),
c AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY retrieved_on ASC NULLS LAST, created_utc ASC NULLS FIRST, subreddit ASC NULLS FIRST, cmtDeleted ASC NULLS FIRST, deleted_by_mod ASC NULLS FIRST, deleted_by_auto ASC NULLS FIRST) AS rn FROM sc WHERE id IS NOT NULL) WHERE rn = 1)
SELECT subreddit, CAST(make_timestamp(created_utc * 1000000) AS DATE) AS day, count(*) AS comments,
       count(*) FILTER (WHERE deleted_by_mod) AS mod_comments, count(*) FILTER (WHERE deleted_by_auto) AS auto_comments,
       count(*) FILTER (WHERE cmtDeleted) AS removed
FROM c WHERE subreddit IS NOT NULL AND created_utc IS NOT NULL GROUP BY ALL
