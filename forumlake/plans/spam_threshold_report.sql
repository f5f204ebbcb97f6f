WITH sp AS (SELECT *, make_timestamp(created_utc * 1000000) AS createdDate, (author = '[deleted]' AND author_fullname IS NULL) AS accDeleted, (selftext = '[removed]') AS postDeleted, CASE WHEN title IS NULL THEN NULL ELSE len(list_filter(string_split(lower(title), ' '), lambda x: coalesce(contains(lower(url), x), false))) * 100.0::DOUBLE / len(string_split(lower(title), ' ')) END AS matchPercent FROM posts), t AS (SELECT unnest([55, 60]) AS threshold)
SELECT threshold::INT AS threshold,
       count(*) FILTER (WHERE matchPercent >= threshold AND domain <> 'self.' || subreddit) AS flagged,
       count(*) FILTER (WHERE (matchPercent >= threshold AND domain <> 'self.' || subreddit) IS NULL) AS unknown,
       count(*) AS total,
       CASE WHEN count(*) = 0 THEN NULL ELSE count(*) FILTER (WHERE matchPercent >= threshold AND domain <> 'self.' || subreddit) * 100.0::DOUBLE / count(*) END AS flagged_pct
FROM t, sp GROUP BY threshold
