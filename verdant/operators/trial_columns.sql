-- Reference SQL (DuckDB): trial expiry and the member's latest-starting trial
-- added to plan interval rows. Placeholder {rows} names the input rows.
SELECT b.*,
       CASE WHEN b.type_clean = '6 mo trial' THEN b.start_dt + INTERVAL 180 DAY
            WHEN b.type_clean = '2 mo trial' THEN b.start_dt + CASE WHEN b.start_dt < TIMESTAMP '2021-12-20 00:00:00'
                                                                   THEN INTERVAL 30 DAY ELSE INTERVAL 60 DAY END
       END AS trial_expiration,
       lt.latest_trial
FROM {rows} b
LEFT JOIN (
  SELECT email, struct_pack(start_dt := start_dt, type_clean := type_clean) AS latest_trial
  FROM (SELECT *, row_number() OVER (PARTITION BY email ORDER BY start_dt DESC, source_seq DESC) AS rn
        FROM {rows} WHERE type_clean IN ('2 mo trial', '6 mo trial'))
  WHERE rn = 1
) lt ON b.email = lt.email
