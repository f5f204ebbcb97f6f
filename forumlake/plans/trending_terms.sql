WITH records AS (
  SELECT subreddit, created_utc, concat_ws(' ', CASE WHEN title NOT IN ('[removed]', '[deleted]') THEN title END,
    CASE WHEN selftext NOT IN ('[removed]', '[deleted]') THEN selftext END) AS text
  FROM posts WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id
    ORDER BY retrieved_on NULLS LAST, title NULLS FIRST, selftext NULLS FIRST, created_utc NULLS FIRST, subreddit NULLS FIRST) = 1
  UNION ALL
  SELECT subreddit, created_utc, CASE WHEN body NOT IN ('[removed]', '[deleted]') THEN body END
  FROM comments WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id
    ORDER BY retrieved_on NULLS LAST, body NULLS FIRST, created_utc NULLS FIRST, subreddit NULLS FIRST) = 1
), texts AS (
  SELECT subreddit, CAST(date_trunc('week', make_timestamp(created_utc * 1000000)) AS DATE) AS week,
    list_distinct(list_transform(regexp_extract_all(text, '[\p{L}\p{M}\p{N}]+'), lambda x: lower(x))) AS words
  FROM records WHERE subreddit IS NOT NULL AND created_utc IS NOT NULL
), sizes AS (SELECT subreddit, week, count(*) AS b FROM texts WHERE len(words) > 0 GROUP BY ALL),
found AS (SELECT subreddit, week, word, count(*) AS a FROM (SELECT subreddit, week, unnest(words) AS word FROM texts) GROUP BY ALL),
joined AS (
  SELECT f.subreddit, f.week, f.word, f.a, s.b,
    coalesce((SELECT sum(g.a) FROM found g WHERE g.subreddit = f.subreddit AND g.word = f.word AND g.week < f.week AND g.week >= f.week - 28), 0) AS c,
    coalesce((SELECT sum(t.b) FROM sizes t WHERE t.subreddit = f.subreddit AND t.week < f.week AND t.week >= f.week - 28), 0) AS d
  FROM found f JOIN sizes s ON s.subreddit = f.subreddit AND s.week = f.week
), shares AS (SELECT *, (a + c) / (b + d) AS e FROM joined WHERE d > 0 AND a * d > c * b),
strong AS (SELECT *, 2 * (a * ln(a / (b * e)) + CASE WHEN c > 0 THEN c * ln(c / (d * e)) ELSE 0 END) AS strength FROM shares)
SELECT subreddit, week, word, a AS texts, CAST(c AS BIGINT) AS texts_before, strength FROM strong WHERE strength >= 10.83
