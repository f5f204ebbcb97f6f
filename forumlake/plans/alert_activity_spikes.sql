WITH records AS (
  SELECT subreddit, created_utc FROM posts WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_on NULLS LAST) = 1
  UNION ALL
  SELECT subreddit, created_utc FROM comments WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_on NULLS LAST) = 1
), hourly AS (
  SELECT subreddit, created_utc // 3600 AS h, count(*) AS activity FROM records
  WHERE subreddit IS NOT NULL AND created_utc IS NOT NULL GROUP BY ALL
), firsts AS (SELECT subreddit, min(h) AS first FROM hourly GROUP BY ALL),
judged AS (
  SELECT a.subreddit, a.h, a.activity, coalesce(sum(b.activity), 0) / 168 AS usual,
    sqrt(greatest(0, coalesce(sum(b.activity * b.activity), 0) / 168 - (coalesce(sum(b.activity), 0) / 168) ** 2)) AS deviation
  FROM hourly a LEFT JOIN hourly b ON b.subreddit = a.subreddit AND b.h BETWEEN a.h - 168 AND a.h - 1
  GROUP BY a.subreddit, a.h, a.activity
)
SELECT j.subreddit, make_timestamp(j.h * 3600000000) AS hour, activity, usual, deviation
FROM judged j JOIN firsts f ON f.subreddit = j.subreddit
WHERE activity >= 5 AND activity > usual + 3 * deviation AND j.h >= first + 168
