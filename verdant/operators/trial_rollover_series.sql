-- uses: refresh
, r AS (SELECT *, row_number() OVER (PARTITION BY email ORDER BY start_dt, source_seq) AS rk FROM mt WHERE type_clean IN ('2 mo trial', '6 mo trial'))
SELECT strftime(start_dt, '%Y-%m') AS month, type_clean, CASE WHEN rk = 2 THEN 'rollover' ELSE 'initial' END AS sequence,
       count(DISTINCT email) AS members
FROM r GROUP BY 1, 2, 3
