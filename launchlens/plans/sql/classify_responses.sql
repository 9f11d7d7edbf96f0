-- Counted lead-form responses with their first matching eligibility bucket.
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
)
SELECT token, day, CASE
    WHEN qualified = 'yes' THEN 'eligible'
    WHEN legal_age = false THEN 'under18'
    WHEN coalesce(list_bool_or(list_transform(labels, lambda l: coalesce(NOT contains(l, 'Ninguno') AND NOT contains(l, 'Ninguna'), true))), false) THEN 'contra'
    WHEN pregnant = true THEN 'pregnant'
    WHEN bmi < 27 THEN 'bmi_lt27'
    WHEN bmi >= 27 AND bmi < 30 THEN 'bmi_2729'
    ELSE 'other' END AS bucket
FROM g WHERE st IS NULL OR st = '' OR sat >= TIMESTAMPTZ '2026-07-20 00:00:00+00'
