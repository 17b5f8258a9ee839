-- uses:
, words(place, word) AS (  -- the first of these words in a full plan row's state names its bucket
  VALUES (1, 'leave'), (2, 'suspend'), (3, 'activation'), (4, 'deactivate'), (5, 'enrollment'), (6, 'winback'), (7, 'cancell')
), named AS (
  SELECT journey.start_dt, journey.lead_date, coalesce(
    (SELECT 'membership_' || replace(arg_min(word, place), 'cancell', 'cancel') FROM words
     WHERE contains(journey.activity_calc, word) AND journey.mem_type IN ('lettuce', 'carrot', 'household', 'avocado', 'apple')),
    if(journey.mem_type = 'carrot', 'trial activity', NULL)) AS bucket
  FROM journey
)
SELECT bucket, count_if(DATE '2024-07-31' BETWEEN start_dt AND lead_date) AS count_d1,
       count_if(DATE '2025-07-31' BETWEEN start_dt AND lead_date) AS count_d2
FROM named WHERE bucket IS NOT NULL GROUP BY bucket HAVING count_d1 > 0 AND count_d2 > 0
