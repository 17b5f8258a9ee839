-- uses: calendar daily
SELECT calendar_date, active_cnts,
       (SELECT max(calendar_date) FROM daily) AS latest_date,
       (SELECT active_cnts FROM daily ORDER BY calendar_date DESC LIMIT 1) AS latest_active
FROM daily WHERE active_cnts = (SELECT max(active_cnts) FROM daily)
