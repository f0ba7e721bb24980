WITH st AS (SELECT user_id, year, month, helpful_count AS c0, TRUE AS c0_present FROM stored_monthly_stats),
ev AS (SELECT user_id, CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month, ts, seq, delta FROM ledger_days WHERE ts >= TIMESTAMPTZ '2023-11-01 00:00:00+00'),
h AS (SELECT user_id, year, month, SUM(delta) AS tot, MIN(s) AS lo, MAX(delta) AS up FROM (
        SELECT *, SUM(delta) OVER (PARTITION BY user_id, year, month ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS s FROM ev)
      GROUP BY user_id, year, month)
SELECT COALESCE(st.user_id, h.user_id) AS user_id, COALESCE(st.year, h.year) AS year, COALESCE(st.month, h.month) AS month,
       CAST(CASE WHEN h.tot IS NULL THEN COALESCE(st.c0, 0) ELSE h.tot - LEAST(-COALESCE(st.c0, 0), h.lo) END AS BIGINT) AS helpful_count
FROM st FULL JOIN h ON st.user_id = h.user_id AND st.year = h.year AND st.month = h.month
WHERE st.c0_present OR h.up > 0
