-- Flow accounts created since launch, outside the test domain, with case-folded email.
SELECT id, lower(email) AS email_key, created_at
FROM users
WHERE landing_source = 'new_onboarding_flow' AND type = 'patient'
  AND created_at >= TIMESTAMPTZ '2026-07-20 00:00:00+00'
  AND lower(email) NOT LIKE '%@qa-team.example'
