WITH fp AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY retrieved_on ASC NULLS LAST, id ASC NULLS FIRST, created_utc ASC NULLS FIRST, subreddit ASC NULLS FIRST, retrieved_on ASC NULLS FIRST) AS rn FROM posts WHERE id IS NOT NULL) WHERE rn = 1), fc AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY retrieved_on ASC NULLS LAST, id ASC NULLS FIRST, created_utc ASC NULLS FIRST, subreddit ASC NULLS FIRST, retrieved_on ASC NULLS FIRST) AS rn FROM comments WHERE id IS NOT NULL) WHERE rn = 1),
r AS (SELECT subreddit, created_utc, 1 AS p, 0 AS c FROM fp UNION ALL SELECT subreddit, created_utc, 0, 1 FROM fc)
SELECT subreddit, make_timestamp((created_utc - created_utc % 3600) * 1000000) AS hour, sum(p)::BIGINT AS posts, sum(c)::BIGINT AS comments
FROM r WHERE subreddit IS NOT NULL AND created_utc IS NOT NULL GROUP BY ALL
