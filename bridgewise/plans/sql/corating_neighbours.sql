WITH i AS (SELECT DISTINCT user_id, video_id FROM ratings WHERE video_id IS NOT NULL),
e AS (SELECT a.user_id AS src, b.user_id AS dst FROM i a JOIN i b ON a.video_id = b.video_id AND a.user_id < b.user_id
      GROUP BY 1, 2 HAVING count(*) >= 7),
d AS (SELECT src AS id, dst AS nbr FROM e UNION ALL SELECT dst, src FROM e)
SELECT id, list(nbr ORDER BY nbr) AS neighbors FROM d GROUP BY id
