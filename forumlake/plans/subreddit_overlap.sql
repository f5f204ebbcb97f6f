WITH members AS (
  SELECT DISTINCT subreddit, author_fullname
  FROM (SELECT subreddit, author, author_fullname FROM posts UNION ALL SELECT subreddit, author, author_fullname FROM comments)
  WHERE subreddit IS NOT NULL AND author_fullname IS NOT NULL
    AND NOT coalesce(author = 'AutoModerator' OR lower(author) LIKE '%-modteam', false)
), sizes AS (SELECT subreddit, count(*) AS authors FROM members GROUP BY subreddit),
pairs AS (
  SELECT a.subreddit AS subreddit_a, b.subreddit AS subreddit_b, count(*) AS shared
  FROM members a JOIN members b ON a.author_fullname = b.author_fullname AND a.subreddit < b.subreddit
  GROUP BY ALL
)
SELECT subreddit_a, subreddit_b, x.authors AS authors_a, y.authors AS authors_b, shared,
  shared / (x.authors + y.authors - shared) AS similarity
FROM pairs JOIN sizes x ON x.subreddit = subreddit_a JOIN sizes y ON y.subreddit = subreddit_b
