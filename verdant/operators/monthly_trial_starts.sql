-- uses: refresh
SELECT strftime(start_dt, '%Y-%m') AS month, count(DISTINCT email) AS members FROM mt
WHERE type_clean IN ('2 mo trial', '6 mo trial') AND start_dt >= TIMESTAMP '2019-06-01 00:00:00' GROUP BY 1
