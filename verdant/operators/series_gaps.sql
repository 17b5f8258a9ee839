-- uses: calendar daily
SELECT c.calendar_date AS missing_date FROM calendar_days c
WHERE c.calendar_date > (SELECT min(calendar_date) FROM daily) AND c.calendar_date < (SELECT max(calendar_date) FROM daily)
  AND c.calendar_date NOT IN (SELECT calendar_date FROM daily)
