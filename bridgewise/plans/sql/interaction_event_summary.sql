SELECT user_id, video_id, count(DISTINCT rating_id) AS n_events,
       min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM ratings WHERE video_id IS NOT NULL GROUP BY user_id, video_id
