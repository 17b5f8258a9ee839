-- uses:
SELECT email, source_seq, start_dt, lead_date, activity_calc FROM journey
WHERE email NOT IN (SELECT email FROM journey WHERE activity_calc IN ('initial enrollment', 'winback', 'technical activation', 'technical reactivation', 'technical re-activation') AND TIMESTAMP '2025-07-31 00:00:00' BETWEEN start_dt AND lead_date)
