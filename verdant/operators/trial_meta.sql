-- uses: refresh
, a AS (SELECT email,
               count(*) FILTER (WHERE type_clean = '6 mo trial') AS six_mo_cnt,
               count(*) FILTER (WHERE type_clean = '2 mo trial') AS two_mo_cnt,
               max(start_dt) FILTER (WHERE type_clean = '6 mo trial') AS last_trial_start_6,
               max(start_dt) FILTER (WHERE type_clean = '2 mo trial') AS last_trial_start_2
        FROM mt WHERE type_clean IN ('2 mo trial', '6 mo trial') GROUP BY email),
b AS (SELECT *, CASE WHEN last_trial_start_2 IS NULL OR last_trial_start_6 > last_trial_start_2 THEN '6 mo trial'
                     WHEN last_trial_start_6 IS NULL OR last_trial_start_2 > last_trial_start_6 THEN '2 mo trial' END AS last_trial_type
      FROM a)
SELECT email, six_mo_cnt, two_mo_cnt, last_trial_start_6, last_trial_start_2,
       CAST(abs(date_diff('day', CAST(last_trial_start_6 AS DATE), CAST(last_trial_start_2 AS DATE))) AS INTEGER) AS date_diff,
       last_trial_type,
       CASE WHEN last_trial_type = '6 mo trial' THEN last_trial_start_6 + INTERVAL 6 MONTH
            WHEN last_trial_type = '2 mo trial' THEN last_trial_start_2 + INTERVAL 2 MONTH END AS last_expiration_date
FROM b
