SELECT oid, CASE coll WHEN 'posts' THEN 'forum_posts' ELSE 'forum_comments' END AS topic,
       CAST(row_number() OVER (PARTITION BY coll ORDER BY oid) AS VARCHAR) AS key, doc AS value
FROM staged_docs WHERE coll IN ('posts', 'comments')
