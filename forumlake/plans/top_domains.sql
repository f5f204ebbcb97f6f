SELECT row_number() OVER (ORDER BY n_posts DESC, domain ASC)::INT AS rank, domain, n_posts FROM (
  SELECT domain, count(DISTINCT id) AS n_posts FROM posts
  WHERE id IS NOT NULL AND domain IS NOT NULL AND NOT starts_with(domain, 'self.') GROUP BY domain)
QUALIFY rank <= 10
