-- One row per distinct event id with its UTC day and landing source.
SELECT DISTINCT ON (event_id) event_id, user_id, event, ts, received_at, properties,
  (ts AT TIME ZONE 'UTC')::DATE AS day, properties['landing_source'] AS landing_source
FROM product_events
