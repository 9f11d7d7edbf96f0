-- Row counts and id-key checks of the six business tables.
WITH t(name, id) AS (
  SELECT 'users', id FROM users UNION ALL SELECT 'subscriptions', id FROM subscriptions
  UNION ALL SELECT 'meetings', id FROM meetings UNION ALL SELECT 'prescriptions', id FROM prescriptions
  UNION ALL SELECT 'device_tokens', id FROM device_tokens UNION ALL SELECT 'health_profiles', id FROM health_profiles
), c AS (SELECT name, id, count(*) OVER (PARTITION BY name, id) AS n FROM t),
shared AS (
  SELECT count(*) AS s FROM (SELECT lower(email) FROM users WHERE email IS NOT NULL GROUP BY 1 HAVING count(DISTINCT id) > 1)
)
SELECT name AS "table", count(*)::BIGINT AS row_count,
  count(*) FILTER (WHERE id IS NULL)::BIGINT AS null_ids,
  count(*) FILTER (WHERE id IS NOT NULL AND n > 1)::BIGINT AS repeated_ids,
  (CASE WHEN name = 'users' THEN (SELECT s FROM shared) ELSE 0 END)::BIGINT AS shared_emails
FROM c GROUP BY name
