-- Flow lead-form page views and distinct users per day and platform.
SELECT (ts AT TIME ZONE 'UTC')::DATE AS day, properties['platform'] AS platform,
  count(DISTINCT event_id)::BIGINT AS opens, count(DISTINCT user_id)::BIGINT AS users
FROM product_events
WHERE event IN ('Lead form page view', 'lead form page view') AND properties['landing_source'] = 'new_onboarding_flow'
  AND (ts AT TIME ZONE 'UTC')::DATE BETWEEN DATE '2026-07-20' AND DATE '2026-11-01'
GROUP BY 1, 2
