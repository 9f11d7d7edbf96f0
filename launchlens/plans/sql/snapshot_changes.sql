-- Keys whose value differs between the two newest versions.
WITH ids AS (SELECT DISTINCT snapshot_id FROM dashboard_snapshot),
newest AS (SELECT block, metric, arm, day, max(value) AS v FROM dashboard_snapshot
           WHERE snapshot_id = (SELECT max(snapshot_id) FROM ids) GROUP BY ALL),
prev AS (SELECT block, metric, arm, day, max(value) AS v FROM dashboard_snapshot
         WHERE snapshot_id = (SELECT max(snapshot_id) FROM ids WHERE snapshot_id < (SELECT max(snapshot_id) FROM ids)) GROUP BY ALL)
SELECT coalesce(n.block, p.block) AS block, coalesce(n.metric, p.metric) AS metric, coalesce(n.arm, p.arm) AS arm,
  coalesce(n.day, p.day) AS day, p.v AS old_value, n.v AS new_value
FROM newest n FULL JOIN prev p
  ON n.block IS NOT DISTINCT FROM p.block AND n.metric IS NOT DISTINCT FROM p.metric
 AND n.arm IS NOT DISTINCT FROM p.arm AND n.day IS NOT DISTINCT FROM p.day
WHERE p.v IS DISTINCT FROM n.v
