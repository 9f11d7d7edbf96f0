-- Configured campaigns in journey order with totals of their newest pull up to the refresh date.
WITH pulls AS (
  SELECT * FROM campaign_series WHERE end_day <= DATE '2026-11-01'
  QUALIFY row_number() OVER (PARTITION BY campaign_id ORDER BY end_day DESC, fetched_at DESC, export_id DESC) = 1
), t AS (
  SELECT campaign_id,
    coalesce(list_sum(list_filter(series['sent'], lambda x: x IS NOT NULL)), 0) AS sent0,
    coalesce(list_sum(list_filter(series['attempted'], lambda x: x IS NOT NULL)), 0) AS attempted,
    coalesce(list_sum(list_filter(series['delivered'], lambda x: x IS NOT NULL)), 0) AS delivered,
    coalesce(list_sum(list_filter(series['opened'], lambda x: x IS NOT NULL)), 0) AS opened,
    coalesce(list_sum(list_filter(series['clicked'], lambda x: x IS NOT NULL)), 0) AS clicked,
    coalesce(list_sum(list_filter(series['converted'], lambda x: x IS NOT NULL)), 0) AS converted,
    coalesce(list_sum(list_filter(series['unsubscribed'], lambda x: x IS NOT NULL)), 0) AS unsubscribed
  FROM pulls
)
SELECT c.position, c.id, c.name, c.description,
  coalesce(CASE WHEN t.sent0 = 0 THEN t.attempted ELSE t.sent0 END, 0)::BIGINT AS sent,
  coalesce(t.delivered, 0)::BIGINT AS delivered, coalesce(t.opened, 0)::BIGINT AS opened,
  coalesce(t.clicked, 0)::BIGINT AS clicked, coalesce(t.converted, 0)::BIGINT AS converted,
  coalesce(t.unsubscribed, 0)::BIGINT AS unsubscribed
FROM campaign_catalog c LEFT JOIN t ON t.campaign_id = c.id
ORDER BY c.position
