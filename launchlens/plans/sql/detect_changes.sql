-- Rows added and removed between the two newest versions, compared as multisets.
WITH ids AS (SELECT DISTINCT snapshot_id FROM dashboard_snapshot),
newest AS (SELECT block, metric, arm, day, value FROM dashboard_snapshot WHERE snapshot_id = (SELECT max(snapshot_id) FROM ids)),
prev AS (SELECT block, metric, arm, day, value FROM dashboard_snapshot
         WHERE snapshot_id = (SELECT max(snapshot_id) FROM ids WHERE snapshot_id < (SELECT max(snapshot_id) FROM ids))),
a AS (SELECT count(*) AS n FROM (SELECT * FROM newest EXCEPT ALL SELECT * FROM prev)),
r AS (SELECT count(*) AS n FROM (SELECT * FROM prev EXCEPT ALL SELECT * FROM newest))
SELECT (a.n + r.n) > 0 AS changed, a.n::BIGINT AS added, r.n::BIGINT AS removed FROM a, r
