WITH i AS (SELECT DISTINCT
             CAST(date_trunc('month', DATE '1970-01-01' + CAST(epoch_us(rated_at) // 86400000000 AS INTEGER)) AS DATE) AS month,
             user_id, video_id
           FROM ratings WHERE video_id IS NOT NULL)
SELECT a.month, a.user_id AS src, b.user_id AS dst, count(*) AS n_shared
FROM i a JOIN i b ON a.month = b.month AND a.video_id = b.video_id AND a.user_id < b.user_id
GROUP BY 1, 2, 3 HAVING count(*) >= 7
