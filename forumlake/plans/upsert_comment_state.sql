SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC NULLS LAST, id DESC NULLS LAST, body DESC NULLS LAST, created_utc DESC NULLS LAST, edited DESC NULLS LAST, score DESC NULLS LAST, author DESC NULLS LAST, author_fullname DESC NULLS LAST, author_created_utc DESC NULLS LAST, parent_id DESC NULLS LAST, link_id DESC NULLS LAST, is_submitter DESC NULLS LAST, permalink DESC NULLS LAST, subreddit DESC NULLS LAST, subreddit_id DESC NULLS LAST, subreddit_name_prefixed DESC NULLS LAST, subreddit_type DESC NULLS LAST, total_awards_received DESC NULLS LAST, controversiality DESC NULLS LAST, retrieved_on DESC NULLS LAST, stickied DESC NULLS LAST) AS rn FROM comments WHERE id IS NOT NULL) WHERE rn = 1
