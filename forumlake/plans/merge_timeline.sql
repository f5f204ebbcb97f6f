WITH d AS (
  SELECT coll, oid,
         CASE WHEN json_valid(doc) AND json_type(doc) = 'OBJECT' AND json_type(doc, '$.created_utc') IN ('BIGINT', 'UBIGINT')
              THEN CAST(json_extract(doc, '$.created_utc') AS BIGINT) END AS created_utc
  FROM staged_docs WHERE coll IN ('posts', 'comments'))
SELECT row_number() OVER (ORDER BY created_utc ASC NULLS LAST, CASE coll WHEN 'posts' THEN 0 ELSE 1 END, oid) AS seq,
       coll, oid, created_utc FROM d
