-- uses:
WITH k AS (SELECT nullif(lower(trim(email)), '') AS e, * EXCLUDE (email) FROM contact_directory),
r AS (SELECT *, row_number() OVER (PARTITION BY e ORDER BY contact_id) AS rn FROM k WHERE e IS NOT NULL)
SELECT e AS email, contact_id, nullif(trim(contact_name), '') AS contact_name, nullif(trim(first_name), '') AS first_name,
       nullif(trim(last_name), '') AS last_name, nullif(trim(phone), '') AS phone
FROM r WHERE rn = 1
