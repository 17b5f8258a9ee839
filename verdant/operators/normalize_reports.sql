-- uses:
SELECT membership_id, nullif(lower(trim(email)), '') AS email, nullif(trim(membership_type), '') AS membership_type,
       nullif(trim(status), '') AS status, start_date,
       CASE WHEN regexp_full_match(trim(end_date), '\d{4}-\d{2}-\d{2}') THEN try_strptime(trim(end_date), '%Y-%m-%d')::DATE END AS end_date,
       date_received
FROM membership_records
