-- uses: log
SELECT email, source_seq, type, type_raw, type_clean, start_dt, lead_date, ingest_date FROM log_statuses
