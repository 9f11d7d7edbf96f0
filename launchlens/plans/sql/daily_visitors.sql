-- Distinct site visitors per UTC day, all traffic, gaps as 0.
WITH days AS (SELECT d::DATE AS day FROM generate_series(DATE '2026-07-20', DATE '2026-11-01', INTERVAL 1 DAY) t(d)),
v AS (
  SELECT (ts AT TIME ZONE 'UTC')::DATE AS day, count(DISTINCT user_id) AS n FROM product_events
  WHERE event = 'Landing view' GROUP BY 1
)
SELECT days.day, coalesce(v.n, 0)::BIGINT AS visitors FROM days LEFT JOIN v USING (day)
