WITH i AS (SELECT DISTINCT r.user_id, r.video_id FROM ratings r JOIN viewers v ON r.user_id = v.user_id
           WHERE r.video_id IS NOT NULL AND NOT v.is_bot),
p AS (SELECT a.user_id, b.user_id AS suggested_id, count(*) AS n_shared FROM i a JOIN i b
      ON a.video_id = b.video_id AND a.user_id <> b.user_id GROUP BY 1, 2 HAVING count(*) >= 7),
l AS (SELECT user_a, user_b FROM user_links UNION SELECT user_b, user_a FROM user_links)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY n_shared DESC, suggested_id) AS pos,
       suggested_id, n_shared
FROM p ANTI JOIN l ON p.user_id = l.user_a AND p.suggested_id = l.user_b
QUALIFY pos <= 10
