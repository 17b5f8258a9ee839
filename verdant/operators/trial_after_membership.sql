-- uses: refresh

, conv AS (SELECT email, source_seq, type_clean, start_dt, latest_trial.start_dt AS trial_start, latest_trial.type_clean AS trial_type,
                  date_diff('day', CAST(latest_trial.start_dt AS DATE), CAST(start_dt AS DATE)) AS days
           FROM mt WHERE type_clean NOT IN ('2 mo trial', '6 mo trial') AND type_clean NOT IN ('park slope', 'bushwick', 'central brooklyn') AND latest_trial IS NOT NULL)
SELECT email, source_seq, type_clean, start_dt, lead_date FROM mt WHERE email IN (SELECT email FROM conv WHERE days < 0)
