-- uses: refresh
, g AS (
  SELECT 'types' AS table_name, 'candidate_not_smaller' AS gate, (SELECT count(*) FROM mt) >= (SELECT count(*) FROM h_types) AS passed, true AS blocking
  UNION ALL SELECT 'types', 'same_earliest_start', (SELECT min(start_dt) FROM mt) = (SELECT min(start_dt) FROM h_types), true
  UNION ALL SELECT 'types', 'latest_not_earlier', (SELECT max(start_dt) FROM mt) >= (SELECT max(start_dt) FROM h_types), true
  UNION ALL SELECT 'types', 'matches_batch_latest', (SELECT max(start_dt) FROM mt) = (SELECT max(start_dt) FROM b_types), true
  UNION ALL SELECT 'types', 'open_rows_majority',
     (SELECT count(*) FILTER (WHERE lead_date = (SELECT max(lead_date) FROM mt)) > count(*) FILTER (WHERE lead_date <> (SELECT max(lead_date) FROM mt)) FROM mt), false
  UNION ALL SELECT 'statuses', 'candidate_not_smaller', (SELECT count(*) FROM ms) >= (SELECT count(*) FROM h_statuses), true
  UNION ALL SELECT 'statuses', 'same_earliest_start', (SELECT min(start_dt) FROM ms) = (SELECT min(start_dt) FROM h_statuses), true
  UNION ALL SELECT 'statuses', 'latest_not_earlier', (SELECT max(start_dt) FROM ms) >= (SELECT max(start_dt) FROM h_statuses), true
  UNION ALL SELECT 'statuses', 'open_rows_majority',
     (SELECT count(*) FILTER (WHERE lead_date = (SELECT max(lead_date) FROM ms)) > count(*) FILTER (WHERE lead_date <> (SELECT max(lead_date) FROM ms)) FROM ms), false)
SELECT * FROM g
