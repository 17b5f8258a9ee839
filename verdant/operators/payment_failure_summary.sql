-- uses:
WITH x AS (SELECT 1)
, fail AS (SELECT contribution_id, nullif(lower(trim(donor_email)), '') AS donor_email, nullif(trim(donor_name), '') AS donor_name,
                  nullif(trim(donor_phone), '') AS donor_phone, nullif(trim(financial_type), '') AS financial_type, date_received, amount
           FROM payment_failures),
summary AS (SELECT donor_email, donor_name, donor_phone, financial_type, max(date_received) AS latest_failure,
                   list(amount ORDER BY date_received, contribution_id) AS amounts, count(*) AS failures
            FROM fail GROUP BY ALL)
SELECT * FROM summary
