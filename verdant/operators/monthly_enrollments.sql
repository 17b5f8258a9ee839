-- uses:
SELECT strftime(start_dt, '%Y-%m') AS month, count(DISTINCT email) AS members FROM journey
WHERE activity_calc = 'initial enrollment' GROUP BY 1
