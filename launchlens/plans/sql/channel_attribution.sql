-- Accounts per marketing source of their last tagged event in the 30 days before sign-up.
WITH a AS (
  SELECT row_number() OVER () AS n, id, lower(email) AS email, created_at FROM users
  WHERE landing_source = 'new_onboarding_flow' AND type = 'patient'
    AND created_at >= TIMESTAMPTZ '2026-07-20 00:00:00+00' AND lower(email) NOT LIKE '%@qa-team.example'
), tagged AS (
  SELECT user_id, ts, event_id, lower(trim(properties['utm_source'])) AS tag FROM product_events
), touched AS (
  SELECT a.n, arg_max(tag, (ts, event_id)) AS source
  FROM a JOIN tagged t ON t.user_id = a.id AND t.ts <= a.created_at AND t.ts >= a.created_at - INTERVAL 720 HOUR
  WHERE tag NOT IN ('', '(none)')
  GROUP BY a.n
)
SELECT source, count(*) AS accounts,
  count(*) FILTER (id IN (SELECT user_id FROM subscriptions WHERE trial_end_at IS NOT NULL)) AS trials,
  count(*) FILTER (email IN (SELECT lower(user_email) FROM meetings WHERE state = 'scheduled' AND user_no_show_at IS NULL
                             AND time < TIMESTAMPTZ '2026-11-01 00:00:00+00')) AS meeting_done,
  count(*) FILTER (id IN (SELECT patient_id FROM prescriptions WHERE issued_at IS NOT NULL)) AS prescribed
FROM a LEFT JOIN touched USING (n)
GROUP BY source
