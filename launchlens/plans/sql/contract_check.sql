-- Required funnel, step and rate keys of the newest version, each expected exactly once.
WITH req(block, metric) AS (VALUES
  ('BF', 'lead_form_opened'), ('BF', 'lead_form_completed'), ('BF', 'eligible'), ('BF', 'not_eligible'),
  ('BF', 'registration_started'), ('BF', 'otp_reached'), ('BF', 'otp_verified'), ('BF', 'social_sign_in'),
  ('BF', 'name_started'), ('BF', 'name_completed'), ('BF', 'account_created'), ('BF', 'trial_started'),
  ('BF', 'in_trial'), ('BF', 'cancelled_in_trial'), ('BF', 'booked_consult'), ('BF', 'meeting_done'),
  ('BF', 'qualified_by_doctor'), ('BF', 'first_prescription'), ('BF', 'app_installed'),
  ('STEPX', 'quiz_started'), ('STEPX', 'quiz_finished'), ('STEPX', 'registration_started'), ('STEPX', 'registration_finished'),
  ('STEPX', 'otp_started'), ('STEPX', 'otp_finished'), ('STEPX', 'name_started'), ('STEPX', 'name_finished'),
  ('VERDICT', 'form'), ('VERDICT', 'activation'), ('VERDICT', 'booking'), ('VERDICT', 'app')),
n AS (
  SELECT block, metric, count(*) AS c FROM dashboard_snapshot
  WHERE snapshot_id = (SELECT max(snapshot_id) FROM dashboard_snapshot) AND arm = 'n' AND day IS NULL
  GROUP BY 1, 2
)
SELECT req.block, req.metric, coalesce(n.c, 0)::BIGINT AS found, coalesce(n.c, 0) = 1 AS ok
FROM req LEFT JOIN n USING (block, metric)
