-- Flow lead-form page views per UTC day, both spellings, copies counted once, gaps as 0.
WITH days AS (SELECT d::DATE AS day FROM generate_series(DATE '2026-07-20', DATE '2026-11-01', INTERVAL 1 DAY) t(d)),
o AS (
  SELECT (ts AT TIME ZONE 'UTC')::DATE AS day, count(DISTINCT event_id) AS n FROM product_events
  WHERE event IN ('Lead form page view', 'lead form page view') AND properties['landing_source'] = 'new_onboarding_flow'
  GROUP BY 1
)
SELECT days.day, coalesce(o.n, 0)::BIGINT AS opens FROM days LEFT JOIN o USING (day)
