-- uses: log
, l AS (SELECT nullif(lower(trim(email)), '') AS email FROM membership_records WHERE nullif(lower(trim(email)), '') IS NOT NULL),
r AS (SELECT email FROM log_clean WHERE activity_type = 'Membership Signup')
SELECT (SELECT count(*) FROM l WHERE email IN (SELECT email FROM r)) AS matched_left,
       (SELECT count(*) FROM l WHERE email NOT IN (SELECT email FROM r)) AS unmatched_left,
       (SELECT count(*) FROM r WHERE email NOT IN (SELECT email FROM l)) AS unmatched_right
