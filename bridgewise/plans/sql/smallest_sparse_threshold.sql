WITH i AS (SELECT DISTINCT user_id, video_id FROM ratings WHERE video_id IS NOT NULL),
p AS (SELECT count(*) AS n FROM i a JOIN i b ON a.video_id = b.video_id AND a.user_id < b.user_id
      GROUP BY a.user_id, b.user_id),
u AS (SELECT count(DISTINCT user_id) AS n_users FROM i),
t AS (SELECT range AS threshold FROM range(1, (SELECT coalesce(max(n), 0) + 2 FROM p))),
e AS (SELECT threshold, (SELECT count(*) FROM p WHERE n >= threshold) AS n_edges FROM t)
SELECT threshold, n_edges, n_users FROM e, u WHERE n_edges <= n_users ORDER BY threshold LIMIT 1
