-- uses: log
, g AS (SELECT *, count(*) OVER (PARTITION BY email, date_trunc('day', start_dt)) AS group_size FROM log_statuses)
SELECT email, source_seq, start_dt, type_clean, group_size FROM g WHERE group_size > 1
