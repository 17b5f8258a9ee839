-- uses:
SELECT l.email, l.start_dt AS leave_start, l.activity_calc AS leave_state,
       coalesce((SELECT list(r.activity_calc ORDER BY r.start_dt, r.source_seq) FROM journey r
                 WHERE r.email = l.email AND r.start_dt > l.start_dt), CAST([] AS VARCHAR[])) AS later_states,
       (SELECT list(r.activity_calc ORDER BY r.start_dt, r.source_seq) FROM journey r WHERE r.email = l.email) AS all_states
FROM journey l WHERE contains(l.activity_calc, 'leave')
