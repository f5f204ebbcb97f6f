SELECT t.text_id,
       CASE WHEN n.name IN ('anger', 'annoyance', 'disapproval', 'disgust', 'fear', 'sadness') THEN 0
            WHEN n.name IN ('joy', 'love', 'admiration', 'approval', 'gratitude', 'relief', 'pride', 'excitement') THEN 2
            ELSE 1 END::INT AS sentiment
FROM emotion_texts t LEFT JOIN emotion_names n ON n.label_id = t.labels[1]
