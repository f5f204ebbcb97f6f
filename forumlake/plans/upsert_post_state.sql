SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC NULLS LAST, id DESC NULLS LAST, title DESC NULLS LAST, selftext DESC NULLS LAST, url DESC NULLS LAST, permalink DESC NULLS LAST, domain DESC NULLS LAST, post_hint DESC NULLS LAST, author DESC NULLS LAST, author_fullname DESC NULLS LAST, created_utc DESC NULLS LAST, subreddit DESC NULLS LAST, subreddit_id DESC NULLS LAST, subreddit_name_prefixed DESC NULLS LAST, subreddit_type DESC NULLS LAST, subreddit_subscribers DESC NULLS LAST, score DESC NULLS LAST, num_comments DESC NULLS LAST, total_awards_received DESC NULLS LAST, edited DESC NULLS LAST, locked DESC NULLS LAST, spoiler DESC NULLS LAST, over_18 DESC NULLS LAST, stickied DESC NULLS LAST, retrieved_on DESC NULLS LAST, is_original_content DESC NULLS LAST, link_flair_text DESC NULLS LAST) AS rn FROM posts WHERE id IS NOT NULL) WHERE rn = 1
