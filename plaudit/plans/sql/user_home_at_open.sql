WITH q AS (SELECT seq, ts, user_id, year(timezone('UTC', ts)) AS y, month(timezone('UTC', ts)) AS m
                 FROM (SELECT DISTINCT ON (seq) * FROM home_opens) WHERE tab = 'home'),
s AS (SELECT q.*,
  COALESCE((SELECT arg_max(h.running_count, (h.ts, h.seq)) FROM user_hist h WHERE h.user_id = q.user_id AND (h.ts, h.seq) < (q.ts, q.seq)), 0) AS all_time_count,
  COALESCE((SELECT arg_max(rc, (x.ts, x.seq)) FROM (
     SELECT *, s - LEAST(0, MIN(s) OVER (PARTITION BY user_id, year, month ORDER BY ts, seq ROWS UNBOUNDED PRECEDING)) AS rc FROM month_run) x
     WHERE x.user_id = q.user_id AND x.year = q.y AND x.month = q.m AND (x.ts, x.seq) < (q.ts, q.seq)), 0) AS monthly_count
  FROM q),
mc AS MATERIALIZED (SELECT *, s - LEAST(0, MIN(s) OVER (PARTITION BY user_id, year, month ORDER BY ts, seq ROWS UNBOUNDED PRECEDING)) AS rc FROM month_run),
days AS (SELECT user_id, day, MIN((ts, seq)) AS first FROM ledger_days WHERE delta = 1 GROUP BY user_id, day)
SELECT s.seq, s.ts, s.user_id, CASE WHEN s.all_time_count >= 500 THEN 'Hall of Fame' WHEN s.all_time_count >= 250 THEN 'Legend' WHEN s.all_time_count >= 100 THEN 'Champion'
     WHEN s.all_time_count >= 50 THEN 'Expert' WHEN s.all_time_count >= 25 THEN 'Mentor' WHEN s.all_time_count >= 10 THEN 'Helper'
     WHEN s.all_time_count >= 1 THEN 'Contributor' ELSE 'Newcomer' END AS title,
  CAST(s.all_time_count AS BIGINT) AS all_time_count, CAST(s.monthly_count AS BIGINT) AS monthly_count,
  CAST(CASE WHEN s.monthly_count > 0 THEN 1 + (
     SELECT COUNT(*) FROM (SELECT user_id, arg_max(rc, (ts, seq)) AS v FROM mc
                           WHERE year = s.y AND month = s.m AND (ts, seq) < (s.ts, s.seq) GROUP BY user_id) z
     WHERE z.v > s.monthly_count) END AS BIGINT) AS monthly_rank,
  CAST(COALESCE((SELECT arg_max(cur, day) FROM (
     SELECT d.day, d.first, ROW_NUMBER() OVER (PARTITION BY grp ORDER BY d.day) AS cur FROM (
       SELECT *, day - CAST(ROW_NUMBER() OVER (ORDER BY day) AS INTEGER) AS grp FROM days WHERE user_id = s.user_id AND first < (s.ts, s.seq)) d)), 0) AS BIGINT) AS current_streak,
  CAST(COALESCE((SELECT MAX(n) FROM (
     SELECT COUNT(*) AS n FROM (SELECT *, day - CAST(ROW_NUMBER() OVER (ORDER BY day) AS INTEGER) AS grp FROM days WHERE user_id = s.user_id AND first < (s.ts, s.seq)) GROUP BY grp)), 0) AS BIGINT) AS longest_streak,
  COALESCE((SELECT list({'sender_id': k.sender_id, 'note': k.note, 'created_at': k.ts} ORDER BY k.ts DESC, k.seq DESC)
            FROM (SELECT * FROM kudos k2 WHERE k2.recipient_id = s.user_id AND (k2.ts, k2.seq) < (s.ts, s.seq)
                  ORDER BY k2.ts DESC, k2.seq DESC LIMIT 5) k), []) AS recent
FROM s
