-- uses: log
SELECT DISTINCT t.email, s.start_dt, s.lead_date, s.type_clean AS state, 'status' AS origin
FROM log_types t JOIN log_statuses s ON s.email = t.email AND s.start_dt BETWEEN t.start_dt AND t.lead_date
UNION
SELECT email, start_dt, lead_date, type_clean, 'type' FROM log_types
