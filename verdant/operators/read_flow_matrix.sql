-- uses:
WITH x AS (SELECT 1)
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
  GROUP BY 1, 2, 3)
SELECT curr_state, prev_state, category, weight FROM cells
