-- Final landed events: one row per distinct on-time event id (arrived within seven days of its time).
SELECT DISTINCT ON (event_id) event_id, user_id, event, ts, received_at, properties,
  (ts AT TIME ZONE 'UTC')::DATE AS day, properties['landing_source'] AS landing_source
FROM product_events
WHERE received_at <= ts + INTERVAL 168 HOUR
