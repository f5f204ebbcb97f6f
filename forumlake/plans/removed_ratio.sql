WITH r AS (
  SELECT 'posts' AS table_name, count(*) FILTER (WHERE selftext = '[removed]') AS removed, count(*) FILTER (WHERE selftext <> '[removed]') AS kept FROM posts
  UNION ALL
  SELECT 'comments', count(*) FILTER (WHERE body = '[removed]'), count(*) FILTER (WHERE body <> '[removed]') FROM comments)
SELECT table_name, removed, kept, CASE WHEN kept = 0 THEN NULL ELSE removed * 100.0::DOUBLE / kept END AS ratio FROM r
