-- uses:
, marked AS (SELECT EXISTS (SELECT 1 FROM journey w WHERE w.email = l.email AND w.activity_calc = 'winback' AND w.start_dt > l.start_dt) AS f
             FROM journey l WHERE contains(l.activity_calc, 'leave'))
SELECT count(*) FILTER (WHERE f) AS with_winback, count(*) FILTER (WHERE NOT f) AS without_winback FROM marked
