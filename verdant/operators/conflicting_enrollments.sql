-- uses:
SELECT email, source_seq, start_dt, type_raw, total_rows FROM journey
WHERE activity_calc = 'initial enrollment' AND total_rows > 1
  AND (contains(lower(type_raw), 'cancelled') OR contains(lower(type_raw), 'deactivated'))
