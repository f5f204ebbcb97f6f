SELECT 'posts' AS table_name, count(*) FILTER (WHERE author = '[deleted]') AS deleted_name,
       count(*) FILTER (WHERE author_fullname IS NULL) AS null_fullname,
       count(*) FILTER (WHERE author = '[deleted]' AND author_fullname IS NULL) AS deleted_both,
       count(*) FILTER (WHERE selftext = '[removed]') AS removed_body FROM posts
UNION ALL
SELECT 'comments', count(*) FILTER (WHERE author = '[deleted]'), count(*) FILTER (WHERE author_fullname IS NULL),
       count(*) FILTER (WHERE author = '[deleted]' AND author_fullname IS NULL), count(*) FILTER (WHERE body = '[removed]') FROM comments
