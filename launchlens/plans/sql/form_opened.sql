-- Unique visits per form from the latest capture of each platform.
SELECT form_id, coalesce(sum(unique_visits), 0)::BIGINT AS opened FROM (
  SELECT * FROM form_visits WHERE captured_at <= TIMESTAMPTZ '2026-11-01 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY form_id, platform ORDER BY captured_at DESC, capture_id DESC) = 1
) GROUP BY 1
