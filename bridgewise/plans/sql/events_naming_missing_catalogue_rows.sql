WITH e AS (SELECT DISTINCT rating_id, user_id, video_id FROM ratings),
f AS (SELECT e.*, v.user_id IS NULL AS missing_viewer,
             (e.video_id IS NOT NULL AND d.video_id IS NULL) AS missing_video
      FROM e LEFT JOIN viewers v ON e.user_id = v.user_id LEFT JOIN videos d ON e.video_id = d.video_id)
SELECT * FROM f WHERE missing_viewer OR missing_video
