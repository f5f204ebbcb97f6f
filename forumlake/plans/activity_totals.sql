WITH fp AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY retrieved_on ASC NULLS LAST, id ASC NULLS FIRST, author_fullname ASC NULLS FIRST, score ASC NULLS FIRST, retrieved_on ASC NULLS FIRST) AS rn FROM posts WHERE id IS NOT NULL) WHERE rn = 1), fc AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY retrieved_on ASC NULLS LAST, id ASC NULLS FIRST, score ASC NULLS FIRST, author_fullname ASC NULLS FIRST, retrieved_on ASC NULLS FIRST) AS rn FROM comments WHERE id IS NOT NULL) WHERE rn = 1)
SELECT (SELECT count(*) FROM fp) AS posts, (SELECT count(*) FROM fc) AS comments,
       (SELECT count(DISTINCT author_fullname) FROM fp) AS post_authors,
       (SELECT count(DISTINCT author_fullname) FROM fc) AS comment_authors,
       (SELECT coalesce(sum(score), 0) FROM fp)::BIGINT AS post_score,
       (SELECT coalesce(sum(score), 0) FROM fc)::BIGINT AS comment_score,
       (SELECT avg(score) FROM fp) AS post_score_mean, (SELECT avg(score) FROM fc) AS comment_score_mean
