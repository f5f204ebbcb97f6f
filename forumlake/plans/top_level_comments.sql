WITH fc AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY retrieved_on ASC NULLS LAST, id ASC NULLS FIRST, author_fullname ASC NULLS FIRST, parent_id ASC NULLS FIRST, link_id ASC NULLS FIRST, retrieved_on ASC NULLS FIRST) AS rn FROM comments WHERE id IS NOT NULL) WHERE rn = 1),
rep AS (SELECT parent_id, count(DISTINCT id) AS replies FROM fc WHERE starts_with(parent_id, 't1_') GROUP BY parent_id)
SELECT substr(fc.parent_id, 4) AS post_id, fc.id AS comment_id, coalesce(rep.replies, 0) AS replies
FROM fc LEFT JOIN rep ON rep.parent_id = 't1_' || fc.id WHERE starts_with(fc.parent_id, 't3_')
