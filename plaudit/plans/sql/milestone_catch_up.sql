WITH RECURSIVE st AS (SELECT user_id, COALESCE(all_time_count, 0) AS c0,
    [l FOR l IN [10, 25, 50, 100, 250, 500] IF (l = 10 AND milestone_10_sent = 1) OR (l = 25 AND milestone_25_sent = 1)
       OR (l = 50 AND milestone_50_sent = 1) OR (l = 100 AND milestone_100_sent = 1)
       OR (l = 250 AND milestone_250_sent = 1) OR (l = 500 AND milestone_500_sent = 1)] AS sent
  FROM stored_user_stats),
ev AS (SELECT user_id, ts, seq, delta, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY ts, seq) AS rn FROM ledger WHERE ts >= TIMESTAMPTZ '2023-11-01 00:00:00+00'),
users AS (SELECT DISTINCT user_id FROM ev),
rec(user_id, rn, cnt, sent, fired, seq, ts) AS (
  SELECT u.user_id, 0, CAST(COALESCE(s.c0, 0) AS BIGINT), COALESCE(s.sent, []::INTEGER[]), CAST(NULL AS INTEGER), CAST(NULL AS BIGINT), CAST(NULL AS TIMESTAMPTZ)
  FROM users u LEFT JOIN st s USING (user_id)
  UNION ALL
  SELECT r.user_id, r.rn + 1, GREATEST(0, r.cnt + e.delta),
         CASE WHEN e.delta = 1 AND f.lvl IS NOT NULL THEN list_append(r.sent, f.lvl) ELSE r.sent END,
         CASE WHEN e.delta = 1 THEN f.lvl END, e.seq, e.ts
  FROM rec r JOIN ev e ON e.user_id = r.user_id AND e.rn = r.rn + 1,
  LATERAL (SELECT CAST(list_min([l FOR l IN [10, 25, 50, 100, 250, 500] IF l <= GREATEST(0, r.cnt + e.delta) AND NOT list_contains(r.sent, l)]) AS INTEGER) AS lvl) f)
SELECT user_id, fired AS level, seq, ts, cnt AS count,
  CASE WHEN cnt >= 500 THEN 'Hall of Fame' WHEN cnt >= 250 THEN 'Legend' WHEN cnt >= 100 THEN 'Champion'
       WHEN cnt >= 50 THEN 'Expert' WHEN cnt >= 25 THEN 'Mentor' WHEN cnt >= 10 THEN 'Helper'
       WHEN cnt >= 1 THEN 'Contributor' ELSE 'Newcomer' END AS title
FROM rec WHERE fired IS NOT NULL
