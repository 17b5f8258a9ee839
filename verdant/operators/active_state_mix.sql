-- uses:
SELECT activity_calc, count(*) AS row_count FROM journey
WHERE TIMESTAMP '2025-06-30 00:00:00' BETWEEN start_dt AND lead_date AND activity_calc IN ('initial enrollment', 'winback', 'technical activation', 'technical reactivation', 'technical re-activation')
GROUP BY activity_calc
