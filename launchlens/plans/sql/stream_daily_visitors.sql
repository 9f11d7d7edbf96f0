-- Final daily distinct site visitors of on-time events.
SELECT (ts AT TIME ZONE 'UTC')::DATE AS day, count(DISTINCT user_id)::BIGINT AS visitors
FROM product_events
WHERE received_at <= ts + INTERVAL 168 HOUR AND event = 'Landing view' AND user_id IS NOT NULL
GROUP BY 1
