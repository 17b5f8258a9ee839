-- uses: log
, k AS (SELECT * FROM log_survivors WHERE subject NOT IN ('Status changed from New to Active', 'Status changed from Pending to New', 'Status changed from Re-activated to Active')),
l AS (SELECT k.*, CASE WHEN activity_type IN ('Membership Signup', 'Change Membership Type')
                       THEN (SELECT r.label FROM log_type_rules r WHERE contains(k.subject, r.pattern) LIMIT 1)
                       WHEN activity_type = 'Change Membership Status'
                       THEN (SELECT r.label FROM log_status_rules r WHERE contains(k.subject, r.pattern) LIMIT 1) END AS label
      FROM k WHERE activity_type IN ('Membership Signup', 'Change Membership Type', 'Change Membership Status'))
SELECT activity_type, subject, count(*) AS rows FROM l WHERE label IS NULL GROUP BY 1, 2
