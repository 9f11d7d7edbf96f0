-- Per case-folded email: any attended, any upcoming, any no-show consult, and the row count.
SELECT lower(user_email) AS email_key,
  bool_or(coalesce(state = 'scheduled' AND time < TIMESTAMPTZ '2026-11-01 00:00:00+00' AND user_no_show_at IS NULL, false)) AS seen,
  bool_or(coalesce(state = 'scheduled' AND time >= TIMESTAMPTZ '2026-11-01 00:00:00+00', false)) AS upcoming,
  bool_or(user_no_show_at IS NOT NULL) AS no_show,
  count(*)::BIGINT AS meetings
FROM meetings WHERE user_email IS NOT NULL
GROUP BY 1
