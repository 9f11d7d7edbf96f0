-- Per onboarding step: sum over days of daily distinct users, and distinct users over the range.
WITH steps(step, event) AS (VALUES
  ('reg_started', 'web registration started'), ('reg_completed', 'web registration completed'),
  ('otp_sent', 'web otp sent'), ('otp_verified', 'web otp verified'),
  ('name_started', 'name collection on web started'), ('name_completed', 'name collection on web completed')),
e AS (
  SELECT s.step, (p.ts AT TIME ZONE 'UTC')::DATE AS day, p.user_id FROM product_events p JOIN steps s ON s.event = p.event
  WHERE p.properties['landing_source'] = 'new_onboarding_flow' AND p.user_id IS NOT NULL
    AND (p.ts AT TIME ZONE 'UTC')::DATE BETWEEN DATE '2026-07-20' AND DATE '2026-11-01'
), daily AS (SELECT step, day, count(DISTINCT user_id) AS n FROM e GROUP BY 1, 2),
summed AS (SELECT step, sum(n) AS s FROM daily GROUP BY 1),
dist AS (SELECT step, count(DISTINCT user_id) AS n FROM e GROUP BY 1)
SELECT steps.step, coalesce(summed.s, 0)::BIGINT AS users_summed, coalesce(dist.n, 0)::BIGINT AS users_distinct
FROM steps LEFT JOIN summed USING (step) LEFT JOIN dist USING (step)
