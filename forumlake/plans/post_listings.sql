WITH fp AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY retrieved_on ASC NULLS LAST, id ASC NULLS FIRST, created_utc ASC NULLS FIRST, subreddit ASC NULLS FIRST, score ASC NULLS FIRST, retrieved_on ASC NULLS FIRST) AS rn FROM posts WHERE id IS NOT NULL) WHERE rn = 1)
SELECT 'new' AS listing, subreddit, rank::INT AS rank, id AS post_id FROM (
  SELECT subreddit, id, row_number() OVER (PARTITION BY subreddit ORDER BY created_utc DESC NULLS LAST, id ASC) AS rank FROM fp WHERE subreddit IS NOT NULL)
WHERE rank <= 10
UNION ALL
SELECT 'top', subreddit, rank::INT, id FROM (
  SELECT subreddit, id, row_number() OVER (PARTITION BY subreddit ORDER BY score DESC NULLS LAST, id ASC) AS rank FROM fp WHERE subreddit IS NOT NULL)
WHERE rank <= 10
