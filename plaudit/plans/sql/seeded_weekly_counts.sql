WITH st AS (SELECT DISTINCT user_id, week_start, weekly_count AS c0, TRUE AS c0_present FROM stored_weekly_stats),
ev AS (SELECT user_id, date_trunc('week', day)::DATE AS week_start, ts, seq, delta FROM ledger_days WHERE ts >= TIMESTAMPTZ '2023-11-01 00:00:00+00'),
h AS (SELECT user_id, week_start, SUM(delta) AS tot, MIN(s) AS lo, MAX(delta) AS up FROM (
        SELECT *, SUM(delta) OVER (PARTITION BY user_id, week_start ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS s FROM ev)
      GROUP BY user_id, week_start)
SELECT COALESCE(st.user_id, h.user_id) AS user_id, COALESCE(st.week_start, h.week_start) AS week_start,
       CAST(CASE WHEN h.tot IS NULL THEN COALESCE(st.c0, 0) ELSE h.tot - LEAST(-COALESCE(st.c0, 0), h.lo) END AS BIGINT) AS weekly_count
FROM st FULL JOIN h ON st.user_id = h.user_id AND st.week_start = h.week_start
WHERE st.c0_present OR h.up > 0
