-- uses: refresh
, t AS (SELECT *, lag(start_dt) OVER (PARTITION BY email ORDER BY start_dt, source_seq) AS prev_start FROM mt WHERE type_clean IN ('2 mo trial', '6 mo trial'))
SELECT t.email, t.source_seq, t.start_dt,
       CAST(date_diff('day', CAST(prev_start AS DATE), CAST(t.start_dt AS DATE)) AS INTEGER) AS days_since_prev_trial,
       CAST(date_diff('day', CAST(t.trial_expiration AS DATE),
                      CAST((SELECT min(p.start_dt) FROM mt p WHERE p.email = t.email AND p.type_clean NOT IN ('2 mo trial', '6 mo trial')
                            AND p.type_clean NOT IN ('park slope', 'bushwick', 'central brooklyn') AND p.start_dt > t.start_dt) AS DATE)) AS INTEGER) AS days_expiry_to_signup
FROM t
