-- Long daily campaign rows, each day from the newest pull that covers it.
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
