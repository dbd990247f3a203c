SELECT DISTINCT user_id, video_id FROM ratings WHERE video_id IS NOT NULL
