-- uses: log
SELECT email, source_seq, start_dt, type_raw, type_clean, type FROM log_status_events
