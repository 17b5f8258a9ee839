-- uses:
, ten AS (SELECT email, start_dt, source_seq FROM (
            SELECT email, start_dt, source_seq, row_number() OVER (PARTITION BY email ORDER BY start_dt, source_seq) AS rn
            FROM journey WHERE activity_calc = 'initial enrollment') WHERE rn = 1),
later AS (SELECT t.email, t.start_dt AS t0, r.start_dt, r.activity_calc, r.mem_type FROM ten t JOIN journey r
          ON r.email = t.email AND (r.start_dt > t.start_dt OR (r.start_dt = t.start_dt AND r.source_seq > t.source_seq))),
per AS (SELECT t.email, year(t.start_dt) AS signup_year, t.start_dt AS t0,
               (SELECT min(start_dt) FROM later l WHERE l.email = t.email AND l.activity_calc IN ('cancelled', 'deactivate', 'deactivated', 'suspended', 'general leave', 'parental leave', 'medical leave', 'care giving leave', 'disability leave')) AS ev,
               (SELECT min(start_dt) FROM later l WHERE l.email = t.email AND l.mem_type IN ('park slope', 'bushwick', 'central brooklyn')) AS cen,
               (SELECT max(lead_date) FROM journey r WHERE r.email = t.email) AS last_end
        FROM ten t),
m AS (SELECT signup_year, CAST(floor(date_diff('second', t0, coalesce(ev, cen, last_end)) / 86400.0) AS INTEGER) AS time, ev IS NOT NULL AS event FROM per),
days AS (SELECT signup_year, time AS day, count(*) FILTER (WHERE event) AS events FROM m GROUP BY 1, 2 HAVING count(*) FILTER (WHERE event) > 0),
risk AS (SELECT d.signup_year, d.day, d.events, (SELECT count(*) FROM m WHERE m.signup_year = d.signup_year AND m.time >= d.day) AS at_risk FROM days d)
SELECT signup_year, day, at_risk, events,
       exp(sum(ln(1 - events / at_risk)) OVER (PARTITION BY signup_year ORDER BY day)) AS survival
FROM risk
