WITH e AS (SELECT DISTINCT rating_id, user_id, rated_at, ingested_at FROM ratings),
d AS (SELECT *, CAST(epoch_us(rated_at) // 86400000000 AS BIGINT) AS dn FROM e),
t AS (SELECT *, epoch_us(ingested_at) >= (dn + 3) * 86400000000 AS late FROM d)
SELECT CAST(DATE '1970-01-01' + CAST(dn AS INTEGER) AS DATE) AS day,
       count(*) FILTER (WHERE NOT late) AS n_ratings,
       count(DISTINCT user_id) FILTER (WHERE NOT late) AS n_viewers,
       count(*) FILTER (WHERE late) AS n_late
FROM t GROUP BY dn HAVING count(*) FILTER (WHERE NOT late) > 0
