WITH i AS (SELECT DISTINCT r.user_id, r.video_id FROM ratings r JOIN viewers v ON r.user_id = v.user_id
           WHERE r.video_id IS NOT NULL AND NOT v.is_bot)
SELECT a.user_id AS src, b.user_id AS dst, count(*) AS n_shared
FROM i a JOIN i b ON a.video_id = b.video_id AND a.user_id < b.user_id
GROUP BY 1, 2 HAVING count(*) >= 7
