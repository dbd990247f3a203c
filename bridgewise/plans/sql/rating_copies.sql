SELECT rating_id, any_value(user_id) AS user_id, any_value(video_id) AS video_id,
       any_value(rated_at) AS rated_at, count(*) AS copies
FROM ratings GROUP BY rating_id
