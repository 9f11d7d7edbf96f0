WITH counted AS (
    SELECT DISTINCT ON (event_id) event_id, event, user_id, ts
    FROM product_events
    WHERE ts >= TIMESTAMPTZ '2026-07-20 00:00:00+00' AND ts < TIMESTAMPTZ '2026-11-02 00:00:00+00'
),
units(unit, step) AS (
    VALUES ('hour', INTERVAL 1 HOUR), ('day', INTERVAL 1 DAY), ('week', INTERVAL 7 DAY), ('month', INTERVAL 1 MONTH)
),
periods AS (
    SELECT unit, unnest(generate_series(date_trunc(unit, TIMESTAMPTZ '2026-07-20 00:00:00+00'),
                                        TIMESTAMPTZ '2026-11-01 23:59:59+00', step)) AS period_start
    FROM units
)
SELECT n.event, p.unit, p.period_start, count(c.event_id) AS events, count(DISTINCT c.user_id) AS users
FROM (SELECT DISTINCT event FROM counted) n
CROSS JOIN periods p
LEFT JOIN counted c ON c.event = n.event AND date_trunc(p.unit, c.ts) = p.period_start
GROUP BY ALL
