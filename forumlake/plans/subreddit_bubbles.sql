WITH fp AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY retrieved_on ASC NULLS LAST, id ASC NULLS FIRST, subreddit ASC NULLS FIRST, subreddit_subscribers ASC NULLS FIRST, score ASC NULLS FIRST, num_comments ASC NULLS FIRST, retrieved_on ASC NULLS FIRST) AS rn FROM posts WHERE id IS NOT NULL) WHERE rn = 1)
SELECT subreddit, count(*) AS posts, max(subreddit_subscribers) AS subscribers, avg(score) AS mean_score,
       coalesce(sum(num_comments), 0)::BIGINT AS comments
FROM fp WHERE subreddit IS NOT NULL GROUP BY subreddit
