-- uses: refresh

, ends AS (SELECT last_day(CAST(range AS DATE)) AS e FROM range(DATE '2024-08-01', DATE '2025-08-01', INTERVAL 1 MONTH)),
cur AS (SELECT DISTINCT ends.e, journey.email, journey.activity_calc AS s FROM ends JOIN journey ON CAST(ends.e AS TIMESTAMP) BETWEEN journey.start_dt AND journey.lead_date),
prv AS (SELECT DISTINCT ends.e, journey.email, journey.activity_calc AS s FROM ends
        JOIN journey ON CAST(last_day(ends.e - INTERVAL 1 MONTH) AS TIMESTAMP) BETWEEN journey.start_dt AND journey.lead_date),
pairs AS (SELECT cur.e AS current_month, cur.email, cur.s AS curr_activity_calc, coalesce(prv.s, 'None') AS prev_activity_calc
          FROM cur LEFT JOIN prv ON cur.e = prv.e AND cur.email = prv.email),
transitions AS (SELECT current_month, curr_activity_calc, prev_activity_calc, count(DISTINCT email) AS unq_email
                FROM pairs GROUP BY 1, 2, 3)
SELECT DISTINCT p.current_month, p.email, p.curr_activity_calc, p.prev_activity_calc,
       lt.latest_trial.start_dt AS last_trial_start, lt.latest_trial.type_clean AS last_trial_type
FROM pairs p LEFT JOIN (SELECT email, max(latest_trial) AS latest_trial FROM mt GROUP BY email) lt ON lt.email = p.email
