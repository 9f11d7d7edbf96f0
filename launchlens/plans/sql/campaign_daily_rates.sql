-- Per campaign and day: sent (attempts when sent is 0), delivered, opened, clicked and step rates.
WITH daily AS (
WITH m AS (
  SELECT campaign_id, end_day, fetched_at, export_id, unnest(map_keys(series)) AS metric, unnest(map_values(series)) AS vals
  FROM campaign_series
), e AS (
  SELECT campaign_id, end_day, fetched_at, export_id, metric, len(vals) AS n,
         unnest(generate_series(1, len(vals))) AS k, unnest(vals) AS value
  FROM m WHERE vals IS NOT NULL
), d AS (
  SELECT campaign_id, metric, (end_day - (n - k)::INTEGER) AS day, value, end_day, fetched_at, export_id FROM e
)
SELECT campaign_id, metric, day, value FROM (
  SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY campaign_id, metric, day
                                             ORDER BY end_day DESC, fetched_at DESC, export_id DESC) = 1
) WHERE value IS NOT NULL
), wide AS (
  SELECT campaign_id, day,
    coalesce(sum(value) FILTER (WHERE metric = 'sent'), 0) AS sent0,
    coalesce(sum(value) FILTER (WHERE metric = 'attempted'), 0) AS attempted,
    coalesce(sum(value) FILTER (WHERE metric = 'delivered'), 0) AS delivered,
    coalesce(sum(value) FILTER (WHERE metric = 'opened'), 0) AS opened,
    coalesce(sum(value) FILTER (WHERE metric = 'clicked'), 0) AS clicked
  FROM daily WHERE metric IN ('sent', 'attempted', 'delivered', 'opened', 'clicked')
  GROUP BY 1, 2
), s AS (SELECT *, CASE WHEN sent0 = 0 THEN attempted ELSE sent0 END AS sent FROM wide)
SELECT campaign_id, day, sent::BIGINT AS sent, delivered::BIGINT AS delivered, opened::BIGINT AS opened,
  clicked::BIGINT AS clicked,
  round_even(delivered::DOUBLE / CASE WHEN sent = 0 THEN 1 ELSE sent END * 1000, 0) / 10 AS delivery_pct,
  round_even(opened::DOUBLE / CASE WHEN delivered = 0 THEN 1 ELSE delivered END * 1000, 0) / 10 AS open_pct,
  round_even(clicked::DOUBLE / CASE WHEN opened = 0 THEN 1 ELSE opened END * 1000, 0) / 10 AS click_pct
FROM s
