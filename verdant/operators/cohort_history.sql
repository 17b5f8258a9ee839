-- uses: refresh
SELECT email, source_seq, type_clean, start_dt, lead_date FROM mt WHERE email IN (SELECT email FROM mt WHERE type_clean IN ('2 mo trial', '6 mo trial'))
