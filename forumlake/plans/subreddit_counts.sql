SELECT row_number() OVER (ORDER BY n_posts DESC, subreddit_id ASC NULLS LAST)::INT AS rank, subreddit_id, n_posts
FROM (SELECT subreddit_id, count(*) AS n_posts FROM posts GROUP BY subreddit_id)
QUALIFY rank <= 200
