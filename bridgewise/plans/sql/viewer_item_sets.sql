SELECT user_id, list(video_id ORDER BY video_id) AS items, count(*) AS n_items
FROM (SELECT DISTINCT user_id, video_id FROM ratings WHERE video_id IS NOT NULL)
GROUP BY user_id
