-- uses: log
SELECT count(*) AS rows, count(DISTINCT email) AS members, min(activity_ts) AS first_ts, max(activity_ts) AS last_ts,
       count(*) / count(DISTINCT email) AS rows_per_member_mean FROM log_clean
