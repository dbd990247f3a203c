WITH i AS (SELECT DISTINCT user_id, video_id FROM ratings WHERE video_id IS NOT NULL),
top AS (SELECT video_id FROM i GROUP BY video_id ORDER BY count(*) DESC, video_id LIMIT 1),
s AS (SELECT a.user_id AS src, b.user_id AS dst, a.video_id FROM i a JOIN i b
      ON a.video_id = b.video_id AND a.user_id < b.user_id)
SELECT src, dst, list(video_id ORDER BY video_id) AS shared, count(*) AS n_shared,
       bool_or(video_id = (SELECT video_id FROM top)) AS featured
FROM s GROUP BY src, dst HAVING count(*) >= 7
