-- uses: refresh
, sheet AS (SELECT trim(list_filter(regexp_extract_all(curr_activity_calc, '[a-zA-Z0-9_ ]+'), lambda x: trim(x) <> '')[-1]) AS curr_state,
                   trim(list_filter(regexp_extract_all(prev_activity_calc, '[a-zA-Z0-9_ ]+'), lambda x: trim(x) <> '')[-1]) AS prev_state
            FROM flow_matrix)
SELECT 'types' AS table_name, concat_ws('|', coalesce(email, ''), coalesce(type, ''), coalesce(type_raw, ''),
       coalesce(strftime(start_dt, '%Y-%m-%d %H:%M:%S'), ''), coalesce(type_clean, '')) AS key, count(*) AS occurrences
FROM mt GROUP BY email, type, type_raw, start_dt, type_clean HAVING count(*) > 1
UNION ALL
SELECT 'contacts', coalesce(nullif(lower(trim(email)), ''), ''), count(*) FROM contact_directory
GROUP BY nullif(lower(trim(email)), '') HAVING count(*) > 1
UNION ALL
SELECT 'flow_matrix', coalesce(curr_state, '') || '|' || coalesce(prev_state, ''), count(*) FROM sheet
GROUP BY curr_state, prev_state HAVING count(*) > 1
