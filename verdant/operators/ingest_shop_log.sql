-- uses:
SELECT source_seq, lower(trim(target_email)) AS email, trim(target_name) AS target_name, subject, activity_date AS visit_ts,
       activity_status, TIMESTAMP '2025-08-02 12:00:00' AS ingest_date
FROM shop_visits WHERE nullif(lower(trim(target_email)), '') IS NOT NULL
