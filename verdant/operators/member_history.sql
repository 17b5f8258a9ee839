-- uses:
SELECT email, start_dt, lead_date, activity_calc, mem_type, row_num FROM journey
WHERE email IN (SELECT nullif(lower(trim(email)), '') FROM member_roster)
  AND start_dt < TIMESTAMP '2025-08-01 00:00:00' AND lead_date >= TIMESTAMP '2025-05-01 00:00:00'
