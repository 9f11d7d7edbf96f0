-- Per arm and metric of the newest trend: total from the launch day on.
WITH t AS (
  SELECT day, arm, metric, max(value) AS v FROM dashboard_snapshot
  WHERE snapshot_id = (SELECT max(snapshot_id) FROM dashboard_snapshot) AND block = 'TREND' GROUP BY ALL
)
SELECT arm, metric, coalesce(sum(CASE WHEN day >= DATE '2026-07-20' THEN v END), 0)::DOUBLE AS total FROM t GROUP BY 1, 2
