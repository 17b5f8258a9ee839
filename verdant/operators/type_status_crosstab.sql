-- uses:
SELECT nullif(trim(membership_type), '') AS membership_type, nullif(trim(status), '') AS status, count(*) AS rows
FROM membership_records GROUP BY 1, 2 HAVING count(*) > 10
