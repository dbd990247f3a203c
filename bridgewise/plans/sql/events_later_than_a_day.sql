SELECT DISTINCT rating_id, user_id, video_id, rated_at, ingested_at,
       CAST((epoch_us(ingested_at) - epoch_us(rated_at)) // 1000000 AS BIGINT) AS delay_s
FROM ratings WHERE epoch_us(ingested_at) - epoch_us(rated_at) > 86400000000
