-- uses: refresh

, conv AS (SELECT email, source_seq, type_clean, start_dt, latest_trial.start_dt AS trial_start, latest_trial.type_clean AS trial_type,
                  date_diff('day', CAST(latest_trial.start_dt AS DATE), CAST(start_dt AS DATE)) AS days
           FROM mt WHERE type_clean NOT IN ('2 mo trial', '6 mo trial') AND type_clean NOT IN ('park slope', 'bushwick', 'central brooklyn') AND latest_trial IS NOT NULL),
st AS (SELECT strftime(start_dt, '%Y-%m') AS month, count(DISTINCT email) AS starters FROM mt WHERE type_clean IN ('2 mo trial', '6 mo trial') GROUP BY 1),
cv AS (SELECT strftime(trial_start, '%Y-%m') AS month, count(DISTINCT email) AS converters FROM conv GROUP BY 1)
SELECT st.month, starters, coalesce(converters, 0) AS converters, coalesce(converters, 0) / starters AS rate
FROM st LEFT JOIN cv ON cv.month = st.month
