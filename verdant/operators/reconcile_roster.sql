-- uses:
, ros AS (SELECT email, membership_type FROM (
            SELECT nullif(lower(trim(email)), '') AS email, trim(membership_type) AS membership_type,
                   row_number() OVER (PARTITION BY nullif(lower(trim(email)), '') ORDER BY contact_id) AS rn
            FROM member_roster WHERE nullif(lower(trim(email)), '') IS NOT NULL AND trim(membership_type) IS DISTINCT FROM 'Zucchini Plan')
          WHERE rn = 1),
last AS (SELECT email, activity_calc, start_dt FROM (
           SELECT *, row_number() OVER (PARTITION BY email ORDER BY start_dt DESC, source_seq DESC) AS rn FROM journey) WHERE rn = 1),
f AS (SELECT r.email, r.membership_type,
             CASE WHEN r.email NOT IN (SELECT email FROM journey) THEN 'missing'
                  WHEN r.email NOT IN (SELECT email FROM journey WHERE activity_calc IN ('initial enrollment', 'winback', 'technical activation', 'technical reactivation', 'technical re-activation')
                                       AND TIMESTAMP '2025-07-31 00:00:00' BETWEEN start_dt AND lead_date) THEN 'inactive' END AS finding,
             l.activity_calc AS last_state, l.start_dt AS last_start
      FROM ros r LEFT JOIN last l ON l.email = r.email)
SELECT * FROM f WHERE finding IS NOT NULL
