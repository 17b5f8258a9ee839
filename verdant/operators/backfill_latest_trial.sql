-- uses: refresh
, best AS (SELECT email, start_dt, type_clean FROM (
             SELECT *, row_number() OVER (PARTITION BY email ORDER BY trial_expiration DESC, start_dt DESC, source_seq DESC) AS rn
             FROM mt WHERE type_clean IN ('2 mo trial', '6 mo trial')) WHERE rn = 1)
SELECT m.source_seq, m.email, m.type_clean, m.start_dt,
       CASE WHEN m.type_clean NOT IN ('2 mo trial', '6 mo trial') AND b.email IS NOT NULL
            THEN struct_pack(start_dt := b.start_dt, type_clean := b.type_clean) END AS latest_trial_by_expiry
FROM mt m LEFT JOIN best b ON b.email = m.email
