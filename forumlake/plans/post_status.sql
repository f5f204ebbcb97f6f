WITH sp AS (SELECT *, make_timestamp(created_utc * 1000000) AS createdDate, (author = '[deleted]' AND author_fullname IS NULL) AS accDeleted, (selftext = '[removed]') AS postDeleted, CASE WHEN title IS NULL THEN NULL ELSE len(list_filter(string_split(lower(title), ' '), lambda x: coalesce(contains(lower(url), x), false))) * 100.0::DOUBLE / len(string_split(lower(title), ' ')) END AS matchPercent FROM posts), sc AS (SELECT *, make_timestamp(created_utc * 1000000) AS createdDate, (author = '[deleted]' AND author_fullname IS NULL) AS accDeleted, (body = '[removed]') AS cmtDeleted, regexp_replace(parent_id, '^t[13]_', '') AS parent_clean, regexp_replace(link_id, '^t3_', '') AS link_clean, suffix(lower(author), '-modteam') AS deleted_by_mod, (author = 'AutoModerator') AS deleted_by_auto FROM comments), mp AS (SELECT link_clean AS post_key, bool_or(coalesce(deleted_by_mod, false)) AS by_mod, bool_or(coalesce(deleted_by_auto, false)) AS by_auto FROM sc WHERE (coalesce(deleted_by_mod, false) OR coalesce(deleted_by_auto, false)) AND link_clean IS NOT NULL GROUP BY link_clean), spc AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY retrieved_on ASC NULLS LAST, id ASC NULLS FIRST, title ASC NULLS FIRST, selftext ASC NULLS FIRST, url ASC NULLS FIRST, permalink ASC NULLS FIRST, domain ASC NULLS FIRST, post_hint ASC NULLS FIRST, author ASC NULLS FIRST, author_fullname ASC NULLS FIRST, created_utc ASC NULLS FIRST, subreddit ASC NULLS FIRST, subreddit_id ASC NULLS FIRST, subreddit_name_prefixed ASC NULLS FIRST, subreddit_type ASC NULLS FIRST, subreddit_subscribers ASC NULLS FIRST, score ASC NULLS FIRST, num_comments ASC NULLS FIRST, total_awards_received ASC NULLS FIRST, edited ASC NULLS FIRST, locked ASC NULLS FIRST, spoiler ASC NULLS FIRST, over_18 ASC NULLS FIRST, stickied ASC NULLS FIRST, retrieved_on ASC NULLS FIRST, is_original_content ASC NULLS FIRST, link_flair_text ASC NULLS FIRST) AS rn FROM sp WHERE id IS NOT NULL) WHERE rn = 1)
SELECT spc.id AS post_key, CASE WHEN coalesce(accDeleted, false) THEN 'AuthorDeleted' WHEN coalesce(postDeleted, false) AND coalesce(accDeleted = false, false) THEN 'SelfDeleted' WHEN coalesce(by_mod, false) THEN 'ModDeleted' WHEN coalesce(by_auto, false) THEN 'AutoDeleted' ELSE 'Active' END AS postStatus FROM spc LEFT JOIN mp ON spc.id = mp.post_key
