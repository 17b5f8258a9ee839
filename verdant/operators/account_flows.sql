-- uses:

, ends AS (SELECT last_day(CAST(range AS DATE)) AS e FROM range(DATE '2024-08-01', DATE '2025-08-01', INTERVAL 1 MONTH)),
cur AS (SELECT DISTINCT ends.e, journey.email, journey.activity_calc AS s FROM ends JOIN journey ON CAST(ends.e AS TIMESTAMP) BETWEEN journey.start_dt AND journey.lead_date),
prv AS (SELECT DISTINCT ends.e, journey.email, journey.activity_calc AS s FROM ends
        JOIN journey ON CAST(last_day(ends.e - INTERVAL 1 MONTH) AS TIMESTAMP) BETWEEN journey.start_dt AND journey.lead_date),
pairs AS (SELECT cur.e AS current_month, cur.email, cur.s AS curr_activity_calc, coalesce(prv.s, 'None') AS prev_activity_calc
          FROM cur LEFT JOIN prv ON cur.e = prv.e AND cur.email = prv.email),
transitions AS (SELECT current_month, curr_activity_calc, prev_activity_calc, count(DISTINCT email) AS unq_email
                FROM pairs GROUP BY 1, 2, 3)
, sheet AS (
  SELECT trim(list_filter(regexp_extract_all(curr_activity_calc, '[a-zA-Z0-9_ ]+'), lambda x: trim(x) <> '')[-1]) AS curr_state,
         trim(list_filter(regexp_extract_all(prev_activity_calc, '[a-zA-Z0-9_ ]+'), lambda x: trim(x) <> '')[-1]) AS prev_state,
         * EXCLUDE (curr_activity_calc, prev_activity_calc)
  FROM flow_matrix),
cells AS (
  SELECT curr_state, prev_state, category, max(CASE WHEN trim(cell) = '1' THEN 1 ELSE 0 END) AS weight
  FROM (SELECT curr_state, prev_state, 'leave' AS category, leave AS cell FROM sheet
        UNION ALL SELECT curr_state, prev_state, 'active' AS category, active AS cell FROM sheet
        UNION ALL SELECT curr_state, prev_state, 'winback' AS category, winback AS cell FROM sheet
        UNION ALL SELECT curr_state, prev_state, 'new_cancel_suspended' AS category, new_cancel_suspended AS cell FROM sheet
        UNION ALL SELECT curr_state, prev_state, 'trial_conversion' AS category, trial_conversion AS cell FROM sheet
        UNION ALL SELECT curr_state, prev_state, 'new_signup' AS category, new_signup AS cell FROM sheet
        UNION ALL SELECT curr_state, prev_state, 'new_leave' AS category, new_leave AS cell FROM sheet
        UNION ALL SELECT curr_state, prev_state, 'new_winback' AS category, new_winback AS cell FROM sheet
        UNION ALL SELECT curr_state, prev_state, 're_activation' AS category, re_activation AS cell FROM sheet)
  GROUP BY 1, 2, 3),
weighted AS (SELECT t.current_month, c.category, t.unq_email * c.weight AS n FROM transitions t
             JOIN cells c ON t.curr_activity_calc = c.curr_state AND t.prev_activity_calc = c.prev_state),
flows AS (SELECT ends.e AS month_end, coalesce(sum(n) FILTER (WHERE category = 'leave'), 0) AS leave, coalesce(sum(n) FILTER (WHERE category = 'active'), 0) AS active, coalesce(sum(n) FILTER (WHERE category = 'winback'), 0) AS winback, coalesce(sum(n) FILTER (WHERE category = 'new_cancel_suspended'), 0) AS new_cancel_suspended, coalesce(sum(n) FILTER (WHERE category = 'trial_conversion'), 0) AS trial_conversion, coalesce(sum(n) FILTER (WHERE category = 'new_signup'), 0) AS new_signup, coalesce(sum(n) FILTER (WHERE category = 'new_leave'), 0) AS new_leave, coalesce(sum(n) FILTER (WHERE category = 'new_winback'), 0) AS new_winback, coalesce(sum(n) FILTER (WHERE category = 're_activation'), 0) AS re_activation
          FROM ends LEFT JOIN weighted ON weighted.current_month = ends.e GROUP BY ends.e)
SELECT * FROM flows
