WITH i AS (SELECT DISTINCT user_id, video_id FROM ratings WHERE video_id IS NOT NULL),
s AS (SELECT a.user_id AS src, b.user_id AS dst, a.video_id FROM i a JOIN i b
      ON a.video_id = b.video_id AND a.user_id < b.user_id),
e AS (SELECT src, dst, count(*) AS n FROM s GROUP BY 1, 2 HAVING count(*) >= 7)
SELECT video_id, count(*) AS n_links, count(*) FILTER (WHERE n = 7) AS n_critical
FROM s JOIN e USING (src, dst) GROUP BY 1
