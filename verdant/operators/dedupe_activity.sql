-- uses: log
SELECT source_seq, email, activity_type, subject, activity_ts, activity_status FROM log_dedup
