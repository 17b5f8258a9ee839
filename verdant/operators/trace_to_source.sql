-- uses: log
, clash AS (SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY email, date_trunc('day', start_dt)) AS n FROM log_statuses) WHERE n > 1)
SELECT c.source_seq, r.source_seq AS raw_seq, r.source_email, r.assignee_name
FROM clash c LEFT JOIN log_checked r ON r.email = c.email AND r.activity_ts = c.start_dt
  AND r.subject = regexp_replace(c.type_raw, '_[0-9]+$', '')
