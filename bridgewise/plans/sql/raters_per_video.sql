SELECT video_id, count(*) AS n_viewers, count(*) * (count(*) - 1) // 2 AS n_pairs
FROM (SELECT DISTINCT user_id, video_id FROM ratings WHERE video_id IS NOT NULL)
GROUP BY video_id
