WITH fp AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY retrieved_on ASC NULLS LAST, id ASC NULLS FIRST, post_hint ASC NULLS FIRST, subreddit ASC NULLS FIRST, retrieved_on ASC NULLS FIRST) AS rn FROM posts WHERE id IS NOT NULL) WHERE rn = 1)
SELECT subreddit, coalesce(post_hint, 'UNKNOWN') AS post_type, count(*) AS n_posts FROM fp WHERE subreddit IS NOT NULL GROUP BY ALL
