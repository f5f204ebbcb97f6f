WITH fc AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY retrieved_on ASC NULLS LAST, id ASC NULLS FIRST, link_id ASC NULLS FIRST, subreddit ASC NULLS FIRST, retrieved_on ASC NULLS FIRST) AS rn FROM comments WHERE id IS NOT NULL) WHERE rn = 1)
SELECT id AS comment_key, regexp_replace(link_id, '^t3_', '') AS link_clean, subreddit FROM fc
WHERE link_id IS NULL OR regexp_replace(link_id, '^t3_', '') NOT IN (SELECT id FROM posts WHERE id IS NOT NULL)
