-- uses:
, days AS (SELECT CAST(range AS DATE) AS signup_date FROM range(DATE '2025-02-03', DATE '2025-08-03', INTERVAL 1 DAY)),
s AS (SELECT CAST(start_dt AS DATE) AS d, count(DISTINCT email) AS n FROM journey WHERE activity_calc = 'initial enrollment' GROUP BY 1),
f AS (SELECT signup_date, coalesce(n, 0) AS signups FROM days LEFT JOIN s ON s.d = days.signup_date),
t AS (SELECT *, sum(signups) OVER (ORDER BY signup_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS trailing_30,
             row_number() OVER (ORDER BY signup_date DESC) AS rk FROM f)
SELECT signup_date, signups, trailing_30, (SELECT avg(trailing_30) FROM t WHERE rk <= 100) AS recent_mean FROM t
