WITH runs AS (
  SELECT make_timestamptz(year(d), month(d), day(d), 9, 0, 0, 'UTC') AS as_of, CAST(d - INTERVAL 7 DAY AS DATE) AS week_start
  FROM (SELECT CAST(unnest(generate_series(DATE '2023-11-06', DATE '2024-02-26', INTERVAL 7 DAY)) AS DATE) AS d)),
wr AS (SELECT user_id, week_start, weekly_count, RANK() OVER (PARTITION BY week_start ORDER BY weekly_count DESC) AS weekly_rank
       FROM weekly WHERE weekly_count > 0),
days AS (SELECT user_id, day, MIN(ts) AS first_ts FROM ledger_days WHERE delta = 1 GROUP BY user_id, day),
x AS (SELECT r.as_of, w.user_id, w.week_start, w.weekly_count, CAST(w.weekly_rank AS BIGINT) AS weekly_rank,
  COALESCE((SELECT arg_max(h.dm_enabled, (h.ts, h.seq)) FROM settings_hist h WHERE h.user_id = w.user_id AND h.ts <= r.as_of), TRUE) AS dm,
  CAST(COALESCE((SELECT arg_max(h.running_count, (h.ts, h.seq)) FROM user_hist h WHERE h.user_id = w.user_id AND h.ts <= r.as_of), 0) AS BIGINT) AS all_time_count,
  CAST(COALESCE((SELECT arg_max(cur, day) FROM (
     SELECT d.day, ROW_NUMBER() OVER (PARTITION BY grp ORDER BY d.day) AS cur FROM (
       SELECT *, day - CAST(ROW_NUMBER() OVER (ORDER BY day) AS INTEGER) AS grp FROM days WHERE user_id = w.user_id AND first_ts <= r.as_of) d)), 0) AS BIGINT) AS current_streak
  FROM runs r JOIN wr w USING (week_start))
SELECT as_of, user_id, week_start, weekly_count, weekly_rank, current_streak, all_time_count,
  CASE WHEN all_time_count >= 500 THEN 'Hall of Fame' WHEN all_time_count >= 250 THEN 'Legend' WHEN all_time_count >= 100 THEN 'Champion'
     WHEN all_time_count >= 50 THEN 'Expert' WHEN all_time_count >= 25 THEN 'Mentor' WHEN all_time_count >= 10 THEN 'Helper'
     WHEN all_time_count >= 1 THEN 'Contributor' ELSE 'Newcomer' END AS title FROM x WHERE dm
