WITH h AS (SELECT file_id, arg_min(value, line_no) AS header FROM rating_lines GROUP BY file_id),
s AS (SELECT l.file_id, l.line_no, l.value, h.header, string_split(l.value, ',') AS f FROM rating_lines l JOIN h USING (file_id)),
c AS (SELECT *,
        trim(regexp_replace(trim(f[1], ' '), chr(13) || '$', ''), ' ') AS f0,
        trim(regexp_replace(trim(f[2], ' '), chr(13) || '$', ''), ' ') AS f1 FROM s),
k AS (SELECT *,
        CASE WHEN regexp_matches(f0, '^-?[0-9]+$') THEN TRY_CAST(f0 AS BIGINT) END AS uid,
        CASE WHEN regexp_matches(f1, '^-?[0-9]+$') THEN TRY_CAST(f1 AS BIGINT) END AS iid FROM c)
SELECT file_id, line_no, value, uid, iid,
  CASE WHEN value = header THEN 'header'
       WHEN regexp_replace(value, '^[ ' || chr(13) || ']+|[ ' || chr(13) || ']+$', '', 'g') = '' THEN 'blank'
       WHEN len(f) < 2 THEN 'too_few_fields'
       WHEN uid IS NULL OR iid IS NULL THEN 'bad_id'
       ELSE 'valid' END AS status
FROM k
