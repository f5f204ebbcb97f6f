SELECT 'posts' AS table_name, 26 AS n_columns, count(*) AS n_rows FROM posts
UNION ALL SELECT 'comments', 20, count(*) FROM comments
