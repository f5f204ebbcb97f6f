WITH sp AS (SELECT *, make_timestamp(created_utc * 1000000) AS createdDate, (author = '[deleted]' AND author_fullname IS NULL) AS accDeleted, (selftext = '[removed]') AS postDeleted, CASE WHEN title IS NULL THEN NULL ELSE len(list_filter(string_split(lower(title), ' '), lambda x: coalesce(contains(lower(url), x), false))) * 100.0::DOUBLE / len(string_split(lower(title), ' ')) END AS matchPercent FROM posts), s AS (SELECT *, (matchPercent >= 60 AND domain <> 'self.' || subreddit) AS isPostSpam FROM sp),
c AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY retrieved_on ASC NULLS LAST, id ASC NULLS FIRST, title ASC NULLS FIRST, selftext ASC NULLS FIRST, url ASC NULLS FIRST, permalink ASC NULLS FIRST, domain ASC NULLS FIRST, post_hint ASC NULLS FIRST, author ASC NULLS FIRST, author_fullname ASC NULLS FIRST, created_utc ASC NULLS FIRST, subreddit ASC NULLS FIRST, subreddit_id ASC NULLS FIRST, subreddit_name_prefixed ASC NULLS FIRST, subreddit_type ASC NULLS FIRST, subreddit_subscribers ASC NULLS FIRST, score ASC NULLS FIRST, num_comments ASC NULLS FIRST, total_awards_received ASC NULLS FIRST, edited ASC NULLS FIRST, locked ASC NULLS FIRST, spoiler ASC NULLS FIRST, over_18 ASC NULLS FIRST, stickied ASC NULLS FIRST, retrieved_on ASC NULLS FIRST, is_original_content ASC NULLS FIRST, link_flair_text ASC NULLS FIRST) AS rn FROM s WHERE id IS NOT NULL) WHERE rn = 1)
SELECT domain, count(*) AS posts, count(*) FILTER (WHERE isPostSpam) AS spam, count(*) FILTER (WHERE isPostSpam IS NULL) AS unknown,
       count(*) FILTER (WHERE isPostSpam) / count(*) AS spam_share
FROM c WHERE domain IS NOT NULL GROUP BY domain
