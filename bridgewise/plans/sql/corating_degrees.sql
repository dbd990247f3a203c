WITH i AS (SELECT DISTINCT user_id, video_id FROM ratings WHERE video_id IS NOT NULL),
e AS (SELECT a.user_id AS src, b.user_id AS dst FROM i a JOIN i b ON a.video_id = b.video_id AND a.user_id < b.user_id
      GROUP BY 1, 2 HAVING count(*) >= 7)
SELECT id, count(*) AS degree FROM (SELECT src AS id FROM e UNION ALL SELECT dst FROM e) GROUP BY id
