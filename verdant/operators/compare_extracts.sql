-- uses: refresh
, a AS (SELECT CAST(activity_ts AS DATE) - CAST(dayofweek(activity_ts) AS INTEGER) AS week, activity_type, count(*) AS rows_a FROM h_clean GROUP BY 1, 2),
b AS (SELECT CAST(activity_ts AS DATE) - CAST(dayofweek(activity_ts) AS INTEGER) AS week, activity_type, count(*) AS rows_b FROM b_clean GROUP BY 1, 2),
lo AS (SELECT greatest((SELECT min(activity_ts) FROM h_clean), (SELECT min(activity_ts) FROM b_clean)) AS v),
hi AS (SELECT least((SELECT max(activity_ts) FROM h_clean), (SELECT max(activity_ts) FROM b_clean)) AS v)
SELECT coalesce(a.week, b.week) AS week, coalesce(a.activity_type, b.activity_type) AS activity_type,
       coalesce(rows_a, 0) AS rows_a, coalesce(rows_b, 0) AS rows_b
FROM a FULL OUTER JOIN b ON a.week = b.week AND a.activity_type = b.activity_type
WHERE coalesce(a.week, b.week) >= (SELECT CAST(v AS DATE) FROM lo)
  AND coalesce(a.week, b.week) + 6 <= (SELECT CAST(v AS DATE) FROM hi)
