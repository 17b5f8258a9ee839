-- uses: calendar daily
SELECT calendar_date, active_cnts, winbacks, active_cnts - winbacks AS active_non_win FROM daily
WHERE date_diff('day', (SELECT min(calendar_date) FROM daily), calendar_date) % 7 = 0
