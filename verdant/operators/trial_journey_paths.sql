-- uses: refresh
, r AS (SELECT email, type_clean, row_number() OVER (PARTITION BY email ORDER BY start_dt, source_seq) AS rk FROM mt
        WHERE email IN (SELECT email FROM mt WHERE type_clean IN ('2 mo trial', '6 mo trial'))),
s AS (SELECT email, max(type_clean) FILTER (WHERE rk = 1) AS step1, max(type_clean) FILTER (WHERE rk = 2) AS step2,
             max(type_clean) FILTER (WHERE rk = 3) AS step3 FROM r GROUP BY email)
SELECT step1, step2, step3, count(*) AS members FROM s GROUP BY 1, 2, 3
