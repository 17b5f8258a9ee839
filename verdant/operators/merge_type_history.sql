-- uses: refresh
SELECT email, source_seq, type, type_raw, type_clean, start_dt, lead_date, ingest_date, trial_expiration, latest_trial FROM mt
