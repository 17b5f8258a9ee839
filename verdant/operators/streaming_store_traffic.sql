-- uses:
WITH v AS (SELECT DISTINCT CAST(activity_date AS DATE) AS visit_date, lower(trim(target_email)) AS email, activity_date AS ts
           FROM shop_visits WHERE nullif(lower(trim(target_email)), '') IS NOT NULL AND activity_status <> 'Cancelled')
SELECT visit_date, count(*) AS visits, count(DISTINCT email) AS shoppers FROM v GROUP BY 1
