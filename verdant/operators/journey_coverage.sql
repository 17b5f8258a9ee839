-- uses: refresh
SELECT DISTINCT email FROM mt WHERE type_clean IN ('lettuce', 'carrot', 'household', 'avocado', 'apple')
  AND email NOT IN (SELECT email FROM journey)
