-- uses: refresh

, shop AS (SELECT lower(trim(target_email)) AS email, activity_date AS visit_ts FROM shop_visits
           WHERE nullif(lower(trim(target_email)), '') IS NOT NULL),
conv AS (SELECT email, type_clean, latest_trial.start_dt AS trial_start FROM mt
         WHERE type_clean NOT IN ('2 mo trial', '6 mo trial') AND type_clean NOT IN ('park slope', 'bushwick', 'central brooklyn') AND latest_trial IS NOT NULL),
cv AS (SELECT email, max(type_clean) AS conv_type, max(CAST(trial_start AS DATE)) AS conv_day FROM conv GROUP BY email),
trials AS (SELECT min(source_seq) AS source_seq, email, min(start_dt) AS start_dt, max(trial_expiration) AS trial_expiration,
                  type_clean, arg_max(latest_trial, start_dt) AS latest_trial
           FROM mt WHERE type_clean IN ('2 mo trial', '6 mo trial')
           AND start_dt BETWEEN (SELECT min(visit_ts) FROM shop) AND (SELECT max(visit_ts) FROM shop)
           GROUP BY email, type_clean, CAST(start_dt AS DATE)),
j AS (SELECT t.source_seq, t.email, t.start_dt, t.trial_expiration, t.type_clean, t.latest_trial, s.visit_ts,
             CASE WHEN s.visit_ts IS NULL THEN 'n/a' WHEN s.visit_ts BETWEEN t.start_dt AND t.trial_expiration THEN 'in trial'
                  WHEN s.visit_ts < t.start_dt THEN 'pre trial' ELSE 'post trial' END AS period
      FROM trials t LEFT JOIN shop s ON s.email = t.email),
habits AS (
  SELECT CAST(j.start_dt AS DATE) AS trial_start_dt, j.email, CAST(j.trial_expiration AS DATE) AS trial_expiration,
         TIMESTAMP '2025-08-02 12:00:00' AS ingest_date, j.type_clean AS orig_type_clean, j.period AS relative_trial_period,
         CASE WHEN CAST(j.start_dt AS DATE) = CAST(j.latest_trial.start_dt AS DATE) THEN 'relevant trial' ELSE 'trial iteration expected' END AS final_trial_flag,
         CASE WHEN CAST(j.start_dt AS DATE) = cv.conv_day THEN cv.conv_type END AS mo_type,
         count(DISTINCT j.visit_ts) AS trips, j.start_dt AS s, j.trial_expiration AS e
  FROM j LEFT JOIN cv ON cv.email = j.email
  GROUP BY j.source_seq, j.email, j.start_dt, j.trial_expiration, j.type_clean, j.period, j.latest_trial, cv.conv_day, cv.conv_type),
t AS (SELECT DISTINCT email, s, e, CASE WHEN mo_type IS NOT NULL THEN 'converter' ELSE 'non_converter' END AS grp FROM habits),
v AS (SELECT DISTINCT t.grp, shop.email, shop.visit_ts FROM t JOIN shop ON shop.email = t.email AND shop.visit_ts BETWEEN t.s AND t.e)
SELECT grp AS "group", dayname(visit_ts) AS weekday, count(*) AS visits, count(DISTINCT email) AS members FROM v GROUP BY 1, 2
