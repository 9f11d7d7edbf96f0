WITH events AS (SELECT DISTINCT ON (event_id) event FROM product_events),
responses AS (
    SELECT DISTINCT ON (token) submitted_at, list_filter(variables, lambda v: v.key = 'qualified')[-1] AS q FROM form_responses
),
event_names(name) AS (
    VALUES ('Lead form page view'), ('lead form page view'), ('Landing view'), ('web registration started'), ('web registration completed'),
           ('web otp sent'), ('web otp verified'), ('name collection on web started'), ('name collection on web completed')
)
SELECT 'users' AS "table", 'spelling' AS rule, count(*) AS row_count,
       count(*) FILTER (trim(lower(landing_source)) = 'new_onboarding_flow' AND landing_source <> 'new_onboarding_flow') AS missed
FROM users
UNION ALL
SELECT 'meetings', 'spelling', count(*), count(*) FILTER (trim(lower(state)) = 'scheduled' AND state <> 'scheduled') FROM meetings
UNION ALL
SELECT 'product_events', 'spelling', count(*),
       count(*) FILTER (trim(lower(event)) IN (SELECT lower(name) FROM event_names) AND event NOT IN (SELECT name FROM event_names))
FROM events
UNION ALL
SELECT 'form_responses', 'spelling', count(*), count(*) FILTER (q.type = 'text' AND trim(lower(q.text)) = 'yes' AND q.text <> 'yes') FROM responses
UNION ALL
SELECT 'users', 'no_time', count(*), count(*) FILTER (created_at IS NULL) FROM users
UNION ALL
SELECT 'meetings', 'no_time', count(*), count(*) FILTER (time IS NULL) FROM meetings
UNION ALL
SELECT 'form_responses', 'no_time', count(*), count(*) FILTER (TRY_CAST(submitted_at AS TIMESTAMPTZ) IS NULL) FROM responses
UNION ALL
SELECT 'subscriptions', 'no_account', count(*), count(*) FILTER (NOT EXISTS (FROM users u WHERE u.id = user_id)) FROM subscriptions
UNION ALL
SELECT 'prescriptions', 'no_account', count(*), count(*) FILTER (NOT EXISTS (FROM users u WHERE u.id = patient_id)) FROM prescriptions
UNION ALL
SELECT 'device_tokens', 'no_account', count(*), count(*) FILTER (NOT EXISTS (FROM users u WHERE u.id = user_id)) FROM device_tokens
UNION ALL
SELECT 'health_profiles', 'no_account', count(*), count(*) FILTER (NOT EXISTS (FROM users u WHERE u.id = user_id)) FROM health_profiles
UNION ALL
SELECT 'meetings', 'no_account', count(*),
       count(*) FILTER (user_email IS NOT NULL AND NOT EXISTS (FROM users u WHERE lower(u.email) = lower(user_email)))
FROM meetings
UNION ALL
SELECT 'campaign_series', 'not_in_catalog', count(*), count(*) FILTER (NOT EXISTS (FROM campaign_catalog c WHERE c.id = campaign_id)) FROM campaign_series
