-- uses: calendar
, m AS (SELECT r.*, EXISTS (SELECT 1 FROM journey x WHERE x.email = r.email AND contains(x.activity_calc, 'leave') AND x.start_dt < r.start_dt) AS had_leave FROM journey r)
SELECT c.calendar_date,
       count(*) FILTER (WHERE activity_calc IN ('initial enrollment', 'winback', 'technical activation', 'technical reactivation', 'technical re-activation')) AS active,
       count(*) FILTER (WHERE activity_calc IN ('deactivated', 'parental leave', 'medical leave', 'care giving leave')) AS inactive,
       count(*) FILTER (WHERE activity_calc IN ('initial enrollment', 'winback', 'technical activation', 'technical reactivation', 'technical re-activation') AND had_leave) AS active_after_leave,
       count(*) FILTER (WHERE activity_calc IN ('winback', 'technical activation', 'technical re-activation')) AS labelled_winback
FROM calendar_days c JOIN m ON CAST(c.calendar_date AS TIMESTAMP) BETWEEN m.start_dt AND m.lead_date
GROUP BY c.calendar_date
