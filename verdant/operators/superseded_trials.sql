-- uses: refresh
SELECT strftime(start_dt, '%Y-%m') AS period, count(*) AS trials FROM mt
WHERE type_clean IN ('2 mo trial', '6 mo trial') AND CAST(start_dt AS DATE) <> CAST(latest_trial.start_dt AS DATE) GROUP BY 1
