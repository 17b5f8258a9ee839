-- uses: balances

, ends AS (SELECT last_day(CAST(range AS DATE)) AS e FROM range(DATE '2024-08-01', DATE '2025-08-01', INTERVAL 1 MONTH)),
cur AS (SELECT DISTINCT ends.e, journey.email, journey.activity_calc AS s FROM ends JOIN journey ON CAST(ends.e AS TIMESTAMP) BETWEEN journey.start_dt AND journey.lead_date),
prv AS (SELECT DISTINCT ends.e, journey.email, journey.activity_calc AS s FROM ends
        JOIN journey ON CAST(last_day(ends.e - INTERVAL 1 MONTH) AS TIMESTAMP) BETWEEN journey.start_dt AND journey.lead_date),
pairs AS (SELECT cur.e AS current_month, cur.email, cur.s AS curr_activity_calc, coalesce(prv.s, 'None') AS prev_activity_calc
          FROM cur LEFT JOIN prv ON cur.e = prv.e AND cur.email = prv.email),
transitions AS (SELECT current_month, curr_activity_calc, prev_activity_calc, count(DISTINCT email) AS unq_email
                FROM pairs GROUP BY 1, 2, 3),
b AS (SELECT ends.e AS month_end, coalesce(sum(t.unq_email) FILTER (WHERE p.balance = 'leave'), 0) AS leave, coalesce(sum(t.unq_email) FILTER (WHERE p.balance = 'active'), 0) AS active, coalesce(sum(t.unq_email) FILTER (WHERE p.balance = 'winback'), 0) AS winback, coalesce(sum(t.unq_email) FILTER (WHERE p.balance = 'suspended'), 0) AS suspended, coalesce(sum(t.unq_email) FILTER (WHERE p.balance = 'reactivated'), 0) AS reactivated
      FROM ends LEFT JOIN transitions t ON t.current_month = ends.e
      LEFT JOIN balance_pairs p ON p.curr_activity_calc = t.curr_activity_calc AND p.prev_activity_calc = t.prev_activity_calc
      GROUP BY ends.e)
SELECT *, active + winback + reactivated AS reported_active FROM b
