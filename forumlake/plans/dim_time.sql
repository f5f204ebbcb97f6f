WITH t AS (SELECT created_utc FROM posts UNION SELECT created_utc FROM comments)
SELECT make_timestamp(created_utc * 1000000) AS time_key,
       year(make_timestamp(created_utc * 1000000))::INT AS year,
       month(make_timestamp(created_utc * 1000000))::INT AS month,
       day(make_timestamp(created_utc * 1000000))::INT AS day,
       hour(make_timestamp(created_utc * 1000000))::INT AS hour,
       minute(make_timestamp(created_utc * 1000000))::INT AS minute,
       second(make_timestamp(created_utc * 1000000))::INT AS second,
       (dayofweek(make_timestamp(created_utc * 1000000)) + 1)::INT AS day_of_week
FROM t WHERE created_utc IS NOT NULL
