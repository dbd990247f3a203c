SELECT DISTINCT rating_id, user_id, video_id, rating, device, rated_at, ingested_at FROM ratings
