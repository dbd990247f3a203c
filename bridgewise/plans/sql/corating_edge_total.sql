WITH i AS (SELECT DISTINCT user_id, video_id FROM ratings WHERE video_id IS NOT NULL)
SELECT count(*) AS n_edges FROM (
  SELECT a.user_id, b.user_id FROM i a JOIN i b ON a.video_id = b.video_id AND a.user_id < b.user_id
  GROUP BY 1, 2 HAVING count(*) >= 7)
