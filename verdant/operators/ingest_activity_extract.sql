-- uses: log
SELECT source_seq, email, target_name, activity_type, subject, activity_ts, activity_status FROM log_clean
