-- Final daily distinct users per onboarding step of the flow, on-time events only.
WITH steps(step, event) AS (VALUES
  ('reg_started', 'web registration started'), ('reg_completed', 'web registration completed'),
  ('otp_sent', 'web otp sent'), ('otp_verified', 'web otp verified'),
  ('name_started', 'name collection on web started'), ('name_completed', 'name collection on web completed'))
SELECT s.step, (p.ts AT TIME ZONE 'UTC')::DATE AS day, count(DISTINCT p.user_id)::BIGINT AS users
FROM product_events p JOIN steps s ON s.event = p.event
WHERE p.received_at <= p.ts + INTERVAL 168 HOUR AND p.properties['landing_source'] = 'new_onboarding_flow'
  AND p.user_id IS NOT NULL
GROUP BY 1, 2
