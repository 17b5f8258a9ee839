-- uses: refresh
, rows AS (SELECT * FROM h_clean WHERE activity_ts < coalesce((SELECT min(activity_ts) FROM b_clean), TIMESTAMP '9999-12-31 00:00:00')
           UNION ALL SELECT * FROM b_clean)
SELECT min(source_seq) AS source_seq, email, target_name, activity_type, subject, activity_ts, activity_status
FROM rows GROUP BY email, activity_ts, activity_type, subject, activity_status, target_name
