-- uses: log
, v AS (SELECT activity_type AS value, count(*) AS freq, count(DISTINCT subject) AS subjects FROM log_clean GROUP BY 1)
SELECT value, freq, (SELECT count(DISTINCT activity_type) FROM log_clean) AS distinct_values, subjects
FROM v ORDER BY freq DESC, value ASC NULLS FIRST LIMIT 15
