WITH crawls AS (
  SELECT 'post' AS kind, id AS record_key, retrieved_on, score, num_comments, edited FROM posts
  UNION ALL SELECT 'comment', id, retrieved_on, score, NULL, edited FROM comments
), single AS (
  SELECT * FROM crawls WHERE record_key IS NOT NULL QUALIFY row_number() OVER (
    PARTITION BY kind, record_key, retrieved_on
    ORDER BY score DESC NULLS LAST, num_comments DESC NULLS LAST, edited DESC NULLS LAST) = 1
), marked AS (
  SELECT *, row_number() OVER w = 1 OR lag(score) OVER w IS DISTINCT FROM score
    OR lag(num_comments) OVER w IS DISTINCT FROM num_comments OR lag(edited) OVER w IS DISTINCT FROM edited AS starts
  FROM single WINDOW w AS (PARTITION BY kind, record_key ORDER BY retrieved_on NULLS FIRST)
)
SELECT kind, record_key, retrieved_on AS valid_from,
  lead(retrieved_on) OVER (PARTITION BY kind, record_key ORDER BY retrieved_on NULLS FIRST) AS valid_to, score, num_comments, edited
FROM marked WHERE starts
