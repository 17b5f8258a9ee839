-- uses:
WITH r AS (
  SELECT nullif(lower(trim(email)), '') AS email,
         CASE trim(membership_type) WHEN 'Trial Membership' THEN 0 WHEN 'Zucchini Plan' THEN 1
              WHEN 'Lettuce Plan' THEN 2 WHEN 'Carrot Plan' THEN 2 WHEN 'Apple Plan' THEN 2 WHEN 'Avocado Plan' THEN 2 END AS rank
  FROM membership_records)
SELECT email, list_sort(list(DISTINCT rank)) AS tiers, count(DISTINCT rank) > 1 AS upgraded
FROM r WHERE email IS NOT NULL AND rank IS NOT NULL GROUP BY email
