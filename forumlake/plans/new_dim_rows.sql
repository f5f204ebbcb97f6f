SELECT author, author_fullname AS author_key FROM (
  SELECT *, row_number() OVER (PARTITION BY author_fullname ORDER BY created_utc ASC NULLS LAST, author ASC NULLS LAST) AS rn
  FROM comments WHERE author_fullname IS NOT NULL) WHERE rn = 1
  AND author_fullname NOT IN (SELECT author_fullname FROM posts WHERE author_fullname IS NOT NULL)
