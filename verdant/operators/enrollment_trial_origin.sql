-- uses: refresh

, origin AS (
  SELECT e.email, e.source_seq, e.start_dt,
         (SELECT count(*) FROM mt WHERE mt.email = e.email AND mt.type_clean IN ('2 mo trial', '6 mo trial')) AS trial_count,
         (SELECT max(start_dt) FROM mt WHERE mt.email = e.email AND mt.type_clean IN ('2 mo trial', '6 mo trial')) AS last_trial_start,
         CASE WHEN EXISTS (SELECT 1 FROM mt WHERE mt.email = e.email AND mt.type_clean = '6 mo trial') THEN '6 mo trial'
              WHEN EXISTS (SELECT 1 FROM mt WHERE mt.email = e.email AND mt.type_clean = '2 mo trial') THEN '2 mo trial'
              ELSE 'no trial' END AS trial_type
  FROM journey e WHERE e.activity_calc = 'initial enrollment' AND e.start_dt >= TIMESTAMP '2020-01-01 00:00:00')
SELECT * FROM origin
