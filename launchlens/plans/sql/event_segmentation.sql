-- Daily events and unique users of the flow's verified-code step, gaps as 0.
WITH days AS (SELECT d::DATE AS day FROM generate_series(DATE '2026-07-20', DATE '2026-11-01', INTERVAL 1 DAY) t(d)),
s AS (
  SELECT (ts AT TIME ZONE 'UTC')::DATE AS day, count(DISTINCT event_id) AS ev, count(DISTINCT user_id) AS us
  FROM product_events WHERE event = 'web otp verified' AND properties['landing_source'] = 'new_onboarding_flow'
  GROUP BY 1
)
SELECT days.day, coalesce(s.ev, 0)::BIGINT AS events, coalesce(s.us, 0)::BIGINT AS users FROM days LEFT JOIN s USING (day)
