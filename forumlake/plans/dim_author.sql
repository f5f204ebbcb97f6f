WITH r AS (SELECT author, author_fullname, created_utc FROM posts UNION ALL SELECT author, author_fullname, created_utc FROM comments)
SELECT author, author_fullname AS author_key FROM (
  SELECT *, row_number() OVER (PARTITION BY author_fullname ORDER BY created_utc ASC NULLS LAST, author ASC NULLS LAST) AS rn
  FROM r WHERE author_fullname IS NOT NULL) WHERE rn = 1
