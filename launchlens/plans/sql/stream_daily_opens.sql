-- Final daily flow lead-form page views of on-time events, any date with a counted event.
SELECT (ts AT TIME ZONE 'UTC')::DATE AS day, count(DISTINCT event_id)::BIGINT AS opens
FROM product_events
WHERE received_at <= ts + INTERVAL 168 HOUR
  AND event IN ('Lead form page view', 'lead form page view') AND properties['landing_source'] = 'new_onboarding_flow'
GROUP BY 1
