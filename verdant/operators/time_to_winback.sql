-- uses:
, t AS (SELECT l.email, l.start_dt AS leave_start, l.activity_calc AS leave_state,
               (SELECT min(w.start_dt) FROM journey w WHERE w.email = l.email AND w.activity_calc = 'winback' AND w.start_dt > l.start_dt) AS winback_start
        FROM journey l WHERE contains(l.activity_calc, 'leave'))
SELECT *, CAST(floor(date_diff('second', leave_start, winback_start) / 86400.0) AS INTEGER) AS days FROM t
