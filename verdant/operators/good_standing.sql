-- uses:
SELECT email FROM journey WHERE lead_date > TIMESTAMP '2025-02-02 12:00:00' AND NOT contains(email, 'test')
GROUP BY email HAVING count(*) FILTER (WHERE activity_calc IN ('cancelled', 'deactivate', 'deactivated', 'suspended', 'general leave', 'parental leave', 'medical leave', 'care giving leave', 'disability leave')) = 0
