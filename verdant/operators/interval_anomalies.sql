-- uses:
SELECT CASE WHEN lead_date < start_dt THEN CAST(floor(date_diff('second', lead_date, start_dt) / 3600.0) AS BIGINT) ELSE -1 END AS hours,
       count(*) AS rows
FROM journey GROUP BY 1
