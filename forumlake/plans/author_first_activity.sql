WITH r AS (SELECT subreddit, author_fullname, created_utc FROM posts UNION ALL SELECT subreddit, author_fullname, created_utc FROM comments),
f AS (SELECT subreddit, author_fullname, min(created_utc) AS first FROM r
      WHERE subreddit IS NOT NULL AND author_fullname IS NOT NULL AND created_utc IS NOT NULL GROUP BY ALL)
SELECT subreddit, CAST(date_trunc('week', make_timestamp(first * 1000000)) AS DATE) AS week, count(*) AS new_authors FROM f GROUP BY ALL
