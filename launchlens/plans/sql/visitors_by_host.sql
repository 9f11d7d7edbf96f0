-- Distinct site visitors per day and host.
SELECT (ts AT TIME ZONE 'UTC')::DATE AS day, properties['host'] AS host, count(DISTINCT user_id)::BIGINT AS visitors
FROM product_events
WHERE event = 'Landing view' AND (ts AT TIME ZONE 'UTC')::DATE BETWEEN DATE '2026-07-20' AND DATE '2026-11-01'
GROUP BY 1, 2
