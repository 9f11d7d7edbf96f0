-- Every consult row with its attended / upcoming / no-show flags at the refresh instant.
SELECT id, lower(user_email) AS email_key, state, time,
  coalesce(state = 'scheduled' AND time < TIMESTAMPTZ '2026-11-01 00:00:00+00' AND user_no_show_at IS NULL, false) AS attended,
  coalesce(state = 'scheduled' AND time >= TIMESTAMPTZ '2026-11-01 00:00:00+00', false) AS upcoming,
  user_no_show_at IS NOT NULL AS no_show
FROM meetings
