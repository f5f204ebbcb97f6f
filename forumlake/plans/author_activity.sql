WITH fp AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY retrieved_on ASC NULLS LAST, id ASC NULLS FIRST, author_fullname ASC NULLS FIRST, created_utc ASC NULLS FIRST, score ASC NULLS FIRST, retrieved_on ASC NULLS FIRST) AS rn FROM posts WHERE id IS NOT NULL) WHERE rn = 1), fc AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY retrieved_on ASC NULLS LAST, id ASC NULLS FIRST, created_utc ASC NULLS FIRST, score ASC NULLS FIRST, author_fullname ASC NULLS FIRST, retrieved_on ASC NULLS FIRST) AS rn FROM comments WHERE id IS NOT NULL) WHERE rn = 1),
r AS (SELECT author_fullname, score, created_utc, true AS is_post FROM fp UNION ALL SELECT author_fullname, score, created_utc, false FROM fc)
SELECT author_fullname AS author_key, count(*) FILTER (WHERE is_post) AS posts, count(*) FILTER (WHERE NOT is_post) AS comments,
       coalesce(sum(score) FILTER (WHERE is_post), 0)::BIGINT AS post_score, coalesce(sum(score) FILTER (WHERE NOT is_post), 0)::BIGINT AS comment_score,
       make_timestamp(min(created_utc) * 1000000) AS first_seen, make_timestamp(max(created_utc) * 1000000) AS last_seen
FROM r WHERE author_fullname IS NOT NULL GROUP BY author_fullname
