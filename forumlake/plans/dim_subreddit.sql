SELECT subreddit_id AS subreddit_key, subreddit, subreddit_name_prefixed, subreddit_type FROM (
  SELECT *, row_number() OVER (PARTITION BY subreddit_id ORDER BY created_utc ASC NULLS LAST, subreddit ASC NULLS LAST,
         subreddit_type ASC NULLS LAST, subreddit_name_prefixed ASC NULLS LAST) AS rn
  FROM posts WHERE subreddit_id IS NOT NULL) WHERE rn = 1
