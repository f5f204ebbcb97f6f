WITH sc AS (SELECT *, make_timestamp(created_utc * 1000000) AS createdDate, (author = '[deleted]' AND author_fullname IS NULL) AS accDeleted, (body = '[removed]') AS cmtDeleted, regexp_replace(parent_id, '^t[13]_', '') AS parent_clean, regexp_replace(link_id, '^t3_', '') AS link_clean, suffix(lower(author), '-modteam') AS deleted_by_mod, (author = 'AutoModerator') AS deleted_by_auto FROM comments), mp AS (SELECT link_clean AS post_key, bool_or(coalesce(deleted_by_mod, false)) AS by_mod, bool_or(coalesce(deleted_by_auto, false)) AS by_auto FROM sc WHERE (coalesce(deleted_by_mod, false) OR coalesce(deleted_by_auto, false)) AND link_clean IS NOT NULL GROUP BY link_clean)
SELECT * FROM mp
