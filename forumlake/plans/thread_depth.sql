WITH RECURSIVE fc AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY retrieved_on ASC NULLS LAST, id ASC NULLS FIRST, author_fullname ASC NULLS FIRST, parent_id ASC NULLS FIRST, link_id ASC NULLS FIRST, retrieved_on ASC NULLS FIRST) AS rn FROM comments WHERE id IS NOT NULL) WHERE rn = 1), tree AS (SELECT id, 1 AS depth FROM fc WHERE starts_with(parent_id, 't3_') UNION ALL SELECT fc.id, tree.depth + 1 FROM fc JOIN tree ON fc.parent_id = 't1_' || tree.id)
SELECT fc.id AS comment_key, regexp_replace(fc.link_id, '^t3_', '') AS post_key, tree.depth::INT AS depth
FROM fc LEFT JOIN tree ON fc.id = tree.id
