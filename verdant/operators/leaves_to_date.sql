-- uses:
, g AS (SELECT start_dt, count(*) AS leaves FROM journey WHERE contains(activity_calc, 'leave') GROUP BY start_dt)
SELECT start_dt, leaves, sum(leaves) OVER (ORDER BY start_dt) AS leaves_to_date FROM g
