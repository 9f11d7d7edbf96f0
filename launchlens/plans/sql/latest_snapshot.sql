-- The newest published version, one row per key with its largest value.
SELECT max(snapshot_id) AS snapshot_id, max(refreshed_at) AS refreshed_at, block, metric, arm, day, max(value) AS value
FROM dashboard_snapshot WHERE snapshot_id = (SELECT max(snapshot_id) FROM dashboard_snapshot)
GROUP BY block, metric, arm, day
