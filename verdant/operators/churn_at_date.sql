-- uses:
, s0 AS (SELECT email, activity_calc FROM journey WHERE TIMESTAMP '2025-07-01 00:00:00' BETWEEN start_dt AND lead_date),
s1 AS (SELECT email, activity_calc FROM journey WHERE TIMESTAMP '2025-07-31 00:00:00' BETWEEN start_dt AND lead_date),
later AS (SELECT DISTINCT email FROM journey WHERE start_dt > TIMESTAMP '2025-07-31 00:00:00'),
p AS (SELECT coalesce(s0.email, s1.email) AS email, s0.activity_calc AS a, s1.activity_calc AS b
      FROM s0 FULL OUTER JOIN s1 ON s0.email = s1.email),
c AS (SELECT CASE WHEN a IN ('initial enrollment', 'winback', 'technical activation', 'technical reactivation', 'technical re-activation') AND b IN ('initial enrollment', 'winback', 'technical activation', 'technical reactivation', 'technical re-activation') THEN 'active throughout'
                  WHEN a IN ('initial enrollment', 'winback', 'technical activation', 'technical reactivation', 'technical re-activation') AND b IN ('cancelled', 'deactivate', 'deactivated', 'suspended', 'general leave', 'parental leave', 'medical leave', 'care giving leave', 'disability leave') THEN 'churners'
                  WHEN a IN ('initial enrollment', 'winback', 'technical activation', 'technical reactivation', 'technical re-activation') AND b IS NULL AND email NOT IN (SELECT email FROM later) THEN 'churners'
                  ELSE 'irrelevant' END AS cat FROM p)
SELECT k.category, count(c.cat) AS rows
FROM (VALUES ('active throughout'), ('churners'), ('irrelevant')) k(category) LEFT JOIN c ON c.cat = k.category
GROUP BY k.category
