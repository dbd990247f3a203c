SELECT least(user_a, user_b) AS src, greatest(user_a, user_b) AS dst, count(*) AS n_links,
       min(created_at) AS first_created_at
FROM user_links WHERE user_b IS NOT NULL AND user_a <> user_b GROUP BY 1, 2
