WITH sp AS (SELECT *, make_timestamp(created_utc * 1000000) AS createdDate, (author = '[deleted]' AND author_fullname IS NULL) AS accDeleted, (selftext = '[removed]') AS postDeleted, CASE WHEN title IS NULL THEN NULL ELSE len(list_filter(string_split(lower(title), ' '), lambda x: coalesce(contains(lower(url), x), false))) * 100.0::DOUBLE / len(string_split(lower(title), ' ')) END AS matchPercent FROM posts)
SELECT *, (matchPercent >= 60 AND domain <> 'self.' || subreddit) AS isPostSpam FROM sp
