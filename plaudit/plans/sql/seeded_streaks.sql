WITH RECURSIVE st AS (SELECT * FROM stored_user_stats),
days AS (SELECT user_id, day, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY day) AS rn
         FROM (SELECT DISTINCT user_id, day FROM ledger_days WHERE delta = 1 AND ts >= TIMESTAMPTZ '2023-11-01 00:00:00+00')),
users AS (SELECT user_id FROM st UNION SELECT user_id FROM days),
rec(user_id, rn, cur, lng, last) AS (
  SELECT u.user_id, 0, CAST(COALESCE(s.current_streak, 0) AS BIGINT), CAST(COALESCE(s.longest_streak, 0) AS BIGINT), s.last_reaction_date
  FROM users u LEFT JOIN st s USING (user_id)
  UNION ALL
  SELECT r.user_id, r.rn + 1,
         CASE WHEN d.day = r.last THEN r.cur WHEN d.day = r.last + 1 THEN r.cur + 1 ELSE 1 END,
         GREATEST(r.lng, CASE WHEN d.day = r.last THEN r.cur WHEN d.day = r.last + 1 THEN r.cur + 1 ELSE 1 END),
         d.day
  FROM rec r JOIN days d ON d.user_id = r.user_id AND d.rn = r.rn + 1)
SELECT user_id, arg_max(cur, rn) AS current_streak, arg_max(lng, rn) AS longest_streak, arg_max(last, rn) AS last_reaction_date
FROM rec GROUP BY user_id
