-- uses: refresh
, m AS (SELECT email, max(start_dt) AS last FROM mt WHERE type_clean IN ('2 mo trial', '6 mo trial') AND start_dt >= TIMESTAMP '2019-06-01 00:00:00'
        GROUP BY email HAVING count(*) > 1)
SELECT year(last) AS year, count(*) AS members FROM m GROUP BY 1
