-- uses: calendar
-- Range join of the calendar with the journey, the plain way.
SELECT c.calendar_date,
       count(*) FILTER (WHERE activity_calc IN ('initial enrollment', 'winback', 'technical activation', 'technical reactivation', 'technical re-activation')) AS active_cnts,
       count(*) FILTER (WHERE activity_calc IN ('parental leave', 'medical leave', 'care giving leave', 'disability leave')) AS temporary_inactive,
       count(*) FILTER (WHERE activity_calc IN ('cancelled', 'deactivated', 'deactivate', 'suspended')) AS revoked,
       count(*) FILTER (WHERE activity_calc = 'general leave') AS general_leave,
       count(*) FILTER (WHERE activity_calc = 'winback') AS winbacks
FROM calendar_days c
JOIN journey ON CAST(c.calendar_date AS TIMESTAMP) BETWEEN journey.start_dt AND journey.lead_date
WHERE NOT contains(journey.email, 'test')
GROUP BY c.calendar_date
