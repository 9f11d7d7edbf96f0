-- Stage counts per landing source.
WITH f AS (
WITH u AS (
  SELECT id, lower(email) AS email_key, created_at, landing_source FROM users
  WHERE type = 'patient'
    AND created_at >= TIMESTAMPTZ '2026-07-20 00:00:00+00'
    AND lower(email) NOT LIKE '%@qa-team.example'
)
SELECT u.landing_source, u.id, u.email_key, u.created_at,
  EXISTS (SELECT 1 FROM subscriptions s WHERE s.user_id = u.id AND s.trial_end_at IS NOT NULL) AS trial,
  EXISTS (SELECT 1 FROM subscriptions s WHERE s.user_id = u.id AND s.trial_end_at IS NOT NULL AND s.active) AS in_trial,
  EXISTS (SELECT 1 FROM subscriptions s WHERE s.user_id = u.id AND s.trial_end_at IS NOT NULL AND NOT s.active) AS cancelled,
  EXISTS (SELECT 1 FROM meetings m WHERE lower(m.user_email) = u.email_key) AS booked,
  EXISTS (SELECT 1 FROM meetings m WHERE lower(m.user_email) = u.email_key AND m.state = 'scheduled'
          AND m.time < TIMESTAMPTZ '2026-11-01 00:00:00+00' AND m.user_no_show_at IS NULL) AS meeting_done,
  EXISTS (SELECT 1 FROM prescriptions p WHERE p.patient_id = u.id AND p.issued_at IS NOT NULL) AS prescribed,
  EXISTS (SELECT 1 FROM device_tokens d WHERE d.user_id = u.id) AS installed
FROM u

)
SELECT landing_source, count(*)::BIGINT AS accounts, count(*) FILTER (WHERE trial)::BIGINT AS trials, count(*) FILTER (WHERE in_trial)::BIGINT AS in_trial,
  count(*) FILTER (WHERE cancelled)::BIGINT AS cancelled,
  count(DISTINCT CASE WHEN booked THEN email_key END)::BIGINT AS booked,
  count(DISTINCT CASE WHEN meeting_done THEN email_key END)::BIGINT AS meeting_done,
  count(*) FILTER (WHERE prescribed)::BIGINT AS prescribed, count(*) FILTER (WHERE installed)::BIGINT AS installed
FROM f GROUP BY 1
