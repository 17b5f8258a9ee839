-- uses: refresh

, conv AS (SELECT email, source_seq, type_clean, start_dt, latest_trial.start_dt AS trial_start, latest_trial.type_clean AS trial_type,
                  date_diff('day', CAST(latest_trial.start_dt AS DATE), CAST(start_dt AS DATE)) AS days
           FROM mt WHERE type_clean NOT IN ('2 mo trial', '6 mo trial') AND type_clean NOT IN ('park slope', 'bushwick', 'central brooklyn') AND latest_trial IS NOT NULL),
m AS (SELECT email, bool_or(type_clean = '2 mo trial') AS two, bool_or(type_clean = '6 mo trial') AS six, min(start_dt) AS first
      FROM mt WHERE type_clean IN ('2 mo trial', '6 mo trial') GROUP BY email),
p AS (SELECT strftime(first, '%Y-%m') AS month,
             CASE WHEN two AND six THEN 'extended' WHEN six THEN '6 mo only' ELSE '2 mo only' END AS path,
             email IN (SELECT email FROM conv WHERE days >= 0) AS converted FROM m)
SELECT month, path, count(*) AS members, count(*) FILTER (WHERE converted) AS converters,
       count(*) FILTER (WHERE converted) / count(*) AS rate FROM p GROUP BY 1, 2
