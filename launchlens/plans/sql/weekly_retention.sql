WITH accounts AS (
    SELECT id, created_at, CAST(date_trunc('week', created_at) AS DATE) AS cohort_week
    FROM users
    WHERE type = 'patient' AND landing_source = 'new_onboarding_flow' AND created_at >= TIMESTAMPTZ '2026-07-20 00:00:00+00'
      AND lower(email) NOT LIKE '%@qa-team.example'
),
weeks AS (
    SELECT a.*, w.week_no, a.created_at + to_days(CAST(7 * w.week_no AS INTEGER)) AS start
    FROM accounts a, range(0, 60) w(week_no)
    WHERE a.created_at + to_days(CAST(7 * (w.week_no + 1) AS INTEGER)) <= TIMESTAMPTZ '2026-11-01 00:00:00+00'
),
lived AS (
    SELECT w.cohort_week, w.week_no, w.id,
           bool_or(e.ts IS NOT NULL) AS active
    FROM weeks w
    LEFT JOIN (SELECT user_id, ts FROM product_events WHERE event = 'App opened') e
      ON e.user_id = w.id AND e.ts >= w.start AND e.ts < w.start + INTERVAL 7 DAY
    GROUP BY ALL
)
SELECT cohort_week, CAST(week_no AS INTEGER) AS week_no, count(*) AS accounts, count(*) FILTER (active) AS active,
       100.0 * count(*) FILTER (active) / count(*) AS pct
FROM lived
GROUP BY ALL
