WITH m AS (
  SELECT source, arg_max(last_id, (timestamp, cnt, last_id)) AS last_id FROM send_marks
  WHERE source IN ('posts', 'comments') GROUP BY source)
SELECT s.coll, s.oid, s.doc FROM staged_docs s LEFT JOIN m ON s.coll = m.source
WHERE s.coll IN ('posts', 'comments') AND (m.last_id IS NULL OR s.oid > m.last_id)
