-- Four headline conversion percentages, one decimal, ties to even, zero denominators as 1.
WITH quiz AS (
WITH g AS (
  SELECT token, form_id, submitted_at AS st,
    CASE WHEN length(submitted_at) > 0 THEN TRY_CAST(submitted_at AS TIMESTAMPTZ) END AS sat,
    TRY_CAST(substr(submitted_at, 1, 10) AS DATE) AS day,
    CASE q.type WHEN 'text' THEN q.text WHEN 'number' THEN CAST(q.number AS VARCHAR) END AS qualified,
    CASE WHEN b.type = 'number' THEN b.number END AS bmi,
    CASE WHEN la.type = 'boolean' THEN la.boolean END AS legal_age,
    CASE WHEN pb.type = 'boolean' THEN pb.boolean END AS pregnant,
    CASE ci.type WHEN 'choices' THEN ci.choices.labels WHEN 'choice' THEN [ci.choice.label] END AS labels
  FROM (
    SELECT token, form_id, submitted_at,
      list_filter(variables, lambda v: v.key = 'qualified')[-1] AS q,
      list_filter(variables, lambda v: v.key = 'bmi')[-1] AS b,
      list_filter(answers, lambda a: a.field.ref = 'legal_age')[-1] AS la,
      list_filter(answers, lambda a: a.field.ref = 'abs_contraindications')[-1] AS ci,
      list_filter(answers, lambda a: a.field.ref = 'pregnancy_breastfeeding')[-1] AS pb
    FROM (SELECT DISTINCT ON (token) * FROM form_responses WHERE form_id = 'qz7Lm2Pa')
  )
), c AS (SELECT form_id, CASE
    WHEN qualified = 'yes' THEN 'eligible'
    WHEN legal_age = false THEN 'under18'
    WHEN coalesce(list_bool_or(list_transform(labels, lambda l: coalesce(NOT contains(l, 'Ninguno') AND NOT contains(l, 'Ninguna'), true))), false) THEN 'contra'
    WHEN pregnant = true THEN 'pregnant'
    WHEN bmi < 27 THEN 'bmi_lt27'
    WHEN bmi >= 27 AND bmi < 30 THEN 'bmi_2729'
    ELSE 'other' END AS bucket FROM g WHERE st IS NULL OR st = '' OR sat >= TIMESTAMPTZ '2026-07-20 00:00:00+00'),
k AS (SELECT count(*) AS completed,
  count(*) FILTER (WHERE bucket = 'eligible') AS eligible, count(*) FILTER (WHERE bucket = 'bmi_lt27') AS bmi_lt27,
  count(*) FILTER (WHERE bucket = 'bmi_2729') AS bmi_2729, count(*) FILTER (WHERE bucket = 'contra') AS contra,
  count(*) FILTER (WHERE bucket = 'under18') AS under18, count(*) FILTER (WHERE bucket = 'pregnant') AS pregnant,
  count(*) FILTER (WHERE bucket = 'other') AS other
FROM c),
o AS (SELECT form_id, coalesce(sum(unique_visits), 0)::BIGINT AS opened FROM (
  SELECT * FROM form_visits WHERE captured_at <= TIMESTAMPTZ '2026-11-01 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY form_id, platform ORDER BY captured_at DESC, capture_id DESC) = 1
) GROUP BY 1)
SELECT coalesce((SELECT opened FROM o WHERE form_id = 'qz7Lm2Pa'), 0)::BIGINT AS opened, completed::BIGINT AS completed, eligible::BIGINT AS eligible, bmi_lt27::BIGINT AS bmi_lt27, bmi_2729::BIGINT AS bmi_2729, contra::BIGINT AS contra, under18::BIGINT AS under18, pregnant::BIGINT AS pregnant, other::BIGINT AS other
FROM k
), fun AS (
WITH f AS (
WITH u AS (
  SELECT id, lower(email) AS email_key, created_at FROM users
  WHERE landing_source = 'new_onboarding_flow' AND type = 'patient'
    AND created_at >= TIMESTAMPTZ '2026-07-20 00:00:00+00'
    AND lower(email) NOT LIKE '%@qa-team.example'
)
SELECT u.id, u.email_key, u.created_at,
  EXISTS (SELECT 1 FROM subscriptions s WHERE s.user_id = u.id AND s.trial_end_at IS NOT NULL) AS trial,
  EXISTS (SELECT 1 FROM subscriptions s WHERE s.user_id = u.id AND s.trial_end_at IS NOT NULL AND s.active) AS in_trial,
  EXISTS (SELECT 1 FROM subscriptions s WHERE s.user_id = u.id AND s.trial_end_at IS NOT NULL AND NOT s.active) AS cancelled,
  EXISTS (SELECT 1 FROM meetings m WHERE lower(m.user_email) = u.email_key) AS booked,
  EXISTS (SELECT 1 FROM meetings m WHERE lower(m.user_email) = u.email_key AND m.state = 'scheduled'
          AND m.time < TIMESTAMPTZ '2026-11-01 00:00:00+00' AND m.user_no_show_at IS NULL) AS meeting_done,
  EXISTS (SELECT 1 FROM prescriptions p WHERE p.patient_id = u.id AND p.issued_at IS NOT NULL) AS prescribed,
  EXISTS (SELECT 1 FROM device_tokens d WHERE d.user_id = u.id) AS installed
FROM u

)
SELECT count(*)::BIGINT AS accounts, count(*) FILTER (WHERE trial)::BIGINT AS trials, count(*) FILTER (WHERE in_trial)::BIGINT AS in_trial,
  count(*) FILTER (WHERE cancelled)::BIGINT AS cancelled,
  count(DISTINCT CASE WHEN booked THEN email_key END)::BIGINT AS booked,
  count(DISTINCT CASE WHEN meeting_done THEN email_key END)::BIGINT AS meeting_done,
  count(*) FILTER (WHERE prescribed)::BIGINT AS prescribed, count(*) FILTER (WHERE installed)::BIGINT AS installed
FROM f
), r AS (
  SELECT 'form' AS rate, quiz.completed AS numerator, quiz.opened AS denominator FROM quiz
  UNION ALL SELECT 'activation', fun.trials, quiz.eligible FROM quiz, fun
  UNION ALL SELECT 'booking', fun.booked, quiz.eligible FROM quiz, fun
  UNION ALL SELECT 'app', fun.installed, quiz.eligible FROM quiz, fun
)
SELECT rate, numerator::BIGINT AS numerator, denominator::BIGINT AS denominator,
  round_even(numerator::DOUBLE / CASE WHEN denominator = 0 THEN 1 ELSE denominator END * 1000, 0) / 10 AS pct
FROM r
