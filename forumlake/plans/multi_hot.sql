SELECT text_id, list_transform(range(0, 19), lambda i: CASE WHEN list_contains(coalesce(label, []), i) THEN 1 ELSE 0 END::INT) AS target
FROM topic_texts
