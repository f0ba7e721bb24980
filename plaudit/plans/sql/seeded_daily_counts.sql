WITH st AS (SELECT DISTINCT user_id, activity_date, reaction_count AS c0, TRUE AS c0_present FROM stored_daily_activity),
ev AS (SELECT user_id, day AS activity_date, ts, seq, delta FROM ledger_days WHERE ts >= TIMESTAMPTZ '2023-11-01 00:00:00+00'),
h AS (SELECT user_id, activity_date, SUM(delta) AS tot, MIN(s) AS lo, MAX(delta) AS up FROM (
        SELECT *, SUM(delta) OVER (PARTITION BY user_id, activity_date ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS s FROM ev)
      GROUP BY user_id, activity_date)
SELECT COALESCE(st.user_id, h.user_id) AS user_id, COALESCE(st.activity_date, h.activity_date) AS activity_date,
       CAST(CASE WHEN h.tot IS NULL THEN COALESCE(st.c0, 0) ELSE h.tot - LEAST(-COALESCE(st.c0, 0), h.lo) END AS BIGINT) AS reaction_count
FROM st FULL JOIN h ON st.user_id = h.user_id AND st.activity_date = h.activity_date
WHERE st.c0_present OR h.up > 0
