WITH p AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY retrieved_on ASC NULLS LAST, created_utc ASC NULLS FIRST) AS rn FROM posts WHERE id IS NOT NULL) WHERE rn = 1),
c AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY retrieved_on ASC NULLS LAST, created_utc ASC NULLS FIRST, link_id ASC NULLS FIRST, subreddit ASC NULLS FIRST) AS rn FROM comments WHERE id IS NOT NULL) WHERE rn = 1),
d AS (SELECT c.subreddit, c.created_utc - p.created_utc AS delay FROM c JOIN p ON regexp_replace(c.link_id, '^t3_', '') = p.id)
SELECT subreddit, count(*) AS comments, quantile_disc(delay, 0.5) AS median_seconds, quantile_disc(delay, 0.9) AS p90_seconds
FROM d WHERE subreddit IS NOT NULL AND delay IS NOT NULL GROUP BY subreddit
