WITH l AS (SELECT DISTINCT least(user_a, user_b) AS src, greatest(user_a, user_b) AS dst
           FROM user_links WHERE user_b IS NOT NULL AND user_a <> user_b),
i AS (SELECT DISTINCT user_id, video_id FROM ratings WHERE video_id IS NOT NULL),
s AS (SELECT l.src, l.dst, count(b.video_id) AS n_shared FROM l
      LEFT JOIN i a ON a.user_id = l.src LEFT JOIN i b ON b.user_id = l.dst AND b.video_id = a.video_id
      GROUP BY 1, 2)
SELECT src, dst, n_shared, n_shared >= 7 AS corated FROM s
