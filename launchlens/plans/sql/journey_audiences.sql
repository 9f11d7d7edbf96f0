WITH people AS (
    SELECT id, lower(email) AS email_key, created_at
    FROM users
    WHERE type = 'patient' AND landing_source = 'new_onboarding_flow' AND lower(email) NOT LIKE '%@qa-team.example'
),
chosen AS (
    SELECT DISTINCT ON (p.email_key) p.email_key, p.id AS user_id, s.active, s.trial_end_at
    FROM subscriptions s
    JOIN people p ON p.id = s.user_id
    WHERE s.trial_end_at IS NOT NULL AND s.created_at >= TIMESTAMPTZ '2026-07-20 00:00:00+00'
    ORDER BY p.email_key, s.created_at DESC, s.id DESC
),
consults AS (
    SELECT lower(user_email) AS email_key, count(*) AS consults, bool_or(user_no_show_at IS NOT NULL) AS missed,
           bool_or(coalesce(state = 'scheduled' AND time < TIMESTAMPTZ '2026-11-01 00:00:00+00' AND user_no_show_at IS NULL, false)) AS held,
           bool_or(coalesce(state = 'scheduled' AND time >= TIMESTAMPTZ '2026-11-01 00:00:00+00', false)) AS ahead
    FROM meetings
    WHERE user_email IS NOT NULL
    GROUP BY ALL
),
members AS (
    SELECT c.*, coalesce(held, false) AS held, coalesce(missed, false) AS missed, coalesce(consults, 0) AS consults,
           NOT coalesce(held, false) AND active IS DISTINCT FROM false AND NOT coalesce(ahead, false) AS stuck
    FROM chosen c
    LEFT JOIN consults USING (email_key)
),
verdicts AS (
    SELECT DISTINCT ON (user_id) user_id, qualification_status
    FROM health_profiles
    WHERE deleted_at IS NULL
    ORDER BY user_id, updated_at DESC, id DESC
),
steps AS (
    SELECT p.email_key, bool_or(e.event = 'web otp verified') AS verified, bool_or(e.event = 'name collection on web completed') AS completed
    FROM product_events e
    JOIN people p ON p.id = e.user_id
    WHERE p.created_at >= TIMESTAMPTZ '2026-07-20 00:00:00+00' AND e.ts < TIMESTAMPTZ '2026-11-01 00:00:00+00'
    GROUP BY ALL
),
due AS (
    SELECT 3 AS position, email_key FROM steps WHERE verified AND NOT completed
    UNION ALL
    SELECT CASE WHEN missed THEN 7 WHEN consults = 0 THEN 6 ELSE 8 END, email_key FROM members WHERE stuck
    UNION ALL
    SELECT 11, email_key
    FROM members m
    JOIN verdicts v USING (user_id)
    WHERE held AND qualification_status = 'qualified' AND NOT EXISTS (FROM device_tokens d WHERE d.user_id = m.user_id)
    UNION ALL
    SELECT 12, email_key
    FROM members
    WHERE active AND trial_end_at >= TIMESTAMPTZ '2026-11-01 00:00:00+00' AND trial_end_at < TIMESTAMPTZ '2026-11-04 00:00:00+00'
)
SELECT position, c.id AS campaign_id, email_key FROM due JOIN campaign_catalog c USING (position)
