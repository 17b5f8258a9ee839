-- uses:
, wanted(snapshot_date) AS (VALUES (DATE '2023-12-31'), (DATE '2024-06-30'), (DATE '2024-12-31'), (DATE '2025-06-30'))
SELECT w.snapshot_date,
       count(journey.email) FILTER (WHERE activity_calc IN ('initial enrollment', 'winback', 'technical activation', 'technical reactivation', 'technical re-activation')) AS active_cnts,
       count(journey.email) FILTER (WHERE activity_calc IN ('parental leave', 'medical leave', 'care giving leave', 'disability leave')) AS temporary_inactive,
       count(journey.email) FILTER (WHERE activity_calc IN ('cancelled', 'deactivated', 'deactivate', 'suspended')) AS revoked,
       count(journey.email) FILTER (WHERE activity_calc = 'general leave') AS general_leave,
       count(journey.email) FILTER (WHERE activity_calc = 'winback') AS winbacks
FROM wanted w LEFT JOIN journey ON CAST(w.snapshot_date AS TIMESTAMP) BETWEEN journey.start_dt AND journey.lead_date
GROUP BY w.snapshot_date
