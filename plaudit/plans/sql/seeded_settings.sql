WITH RECURSIVE st AS (SELECT user_id, COALESCE(dm_notifications_enabled <> 0, TRUE) AS v FROM stored_user_settings),
act AS (SELECT * FROM settings_actions WHERE ts >= TIMESTAMPTZ '2023-11-01 00:00:00+00'),
ord AS (SELECT user_id, action, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY ts, seq) AS rn FROM act),
users AS (SELECT user_id FROM st UNION SELECT user_id FROM act),
rec(user_id, rn, v) AS (
  SELECT u.user_id, 0, COALESCE(st.v, TRUE) FROM users u LEFT JOIN st USING (user_id)
  UNION ALL
  SELECT r.user_id, r.rn + 1, CASE o.action WHEN 'on' THEN TRUE WHEN 'off' THEN FALSE ELSE NOT r.v END
  FROM rec r JOIN ord o ON o.user_id = r.user_id AND o.rn = r.rn + 1)
SELECT user_id, arg_max(v, rn) AS dm_enabled FROM rec GROUP BY user_id
