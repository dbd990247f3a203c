WITH e AS (SELECT DISTINCT rating_id, user_id, video_id, ingested_at FROM ratings WHERE video_id IS NOT NULL),
f AS (SELECT user_id, video_id, min((ingested_at, rating_id)) AS k FROM e GROUP BY user_id, video_id),
r AS (SELECT user_id, k, row_number() OVER (PARTITION BY user_id ORDER BY k) AS pos FROM f)
SELECT user_id, count(*) AS n_items, max(CASE WHEN pos = 7 THEN k[1] END) AS reached_7_at FROM r GROUP BY user_id
