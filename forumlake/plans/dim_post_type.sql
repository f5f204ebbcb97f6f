SELECT DISTINCT coalesce(post_hint, 'UNKNOWN') AS post_hint, md5(coalesce(post_hint, 'UNKNOWN')) AS postType_key FROM posts
