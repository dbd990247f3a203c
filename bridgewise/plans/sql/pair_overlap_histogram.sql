WITH i AS (SELECT DISTINCT user_id, video_id FROM ratings WHERE video_id IS NOT NULL),
p AS (SELECT count(*) AS n FROM i a JOIN i b ON a.video_id = b.video_id AND a.user_id < b.user_id
      GROUP BY a.user_id, b.user_id),
h AS (SELECT n AS n_shared, count(*) AS n_pairs FROM p GROUP BY n)
SELECT n_shared, n_pairs, sum(n_pairs) OVER (ORDER BY n_shared DESC) AS pairs_at_least FROM h
