-- Accounts of the new and the old flow that reach each stage within 28 days of sign-up.
WITH a AS (
  SELECT row_number() OVER () AS n, id, lower(email) AS email, created_at AS c, created_at + INTERVAL 672 HOUR AS e,
    CASE WHEN landing_source = 'new_onboarding_flow' AND created_at >= TIMESTAMPTZ '2026-07-20 00:00:00+00' THEN 'n'
         WHEN landing_source = 'legacy_onboarding' AND created_at >= TIMESTAMPTZ '2026-05-01 00:00:00+00'
              AND created_at < TIMESTAMPTZ '2026-07-01 00:00:00+00' THEN 'o' END AS arm
  FROM users
  WHERE type = 'patient' AND lower(email) NOT LIKE '%@qa-team.example'
    AND created_at + INTERVAL 672 HOUR <= TIMESTAMPTZ '2026-11-01 00:00:00+00'
), hits AS (
  SELECT DISTINCT a.n, 'trial_started' AS stage FROM a JOIN subscriptions s ON s.user_id = a.id
  WHERE s.trial_end_at IS NOT NULL AND s.created_at >= c AND s.created_at < e
  UNION ALL SELECT DISTINCT a.n, 'booked_consult' FROM a JOIN meetings m ON lower(m.user_email) = a.email
  WHERE m.created_at >= c AND m.created_at < e
  UNION ALL SELECT DISTINCT a.n, 'meeting_done' FROM a JOIN meetings m ON lower(m.user_email) = a.email
  WHERE m.state = 'scheduled' AND m.user_no_show_at IS NULL AND m.time >= c AND m.time < e
  UNION ALL SELECT DISTINCT a.n, 'first_prescription' FROM a JOIN prescriptions p ON p.patient_id = a.id
  WHERE p.issued_at >= c AND p.issued_at < e
  UNION ALL SELECT DISTINCT a.n, 'app_installed' FROM a JOIN device_tokens d ON d.user_id = a.id
  WHERE d.created_at >= c AND d.created_at < e
), grid AS (
  SELECT arm, stage FROM (VALUES ('n'), ('o')) x(arm), (VALUES ('trial_started'), ('booked_consult'), ('meeting_done'),
    ('first_prescription'), ('app_installed')) y(stage)
), counts AS (
  SELECT g.arm, g.stage, (SELECT count(*) FROM a WHERE a.arm = g.arm) AS accounts,
    (SELECT count(*) FROM a JOIN hits h ON h.n = a.n WHERE a.arm = g.arm AND h.stage = g.stage) AS reached
  FROM grid g
)
SELECT arm, stage, accounts, reached, CASE WHEN accounts > 0 THEN 100.0::DOUBLE * reached / accounts END AS pct FROM counts
