WITH runs AS (
  SELECT make_timestamptz(year(d), month(d), 1, 9, 0, 0, 'UTC') AS as_of,
         CAST(year(d - INTERVAL 1 MONTH) AS INTEGER) AS year, CAST(month(d - INTERVAL 1 MONTH) AS INTEGER) AS month
  FROM (SELECT unnest(generate_series(DATE '2023-12-01', DATE '2024-03-01', INTERVAL 1 MONTH)) AS d)),
top AS (SELECT year, month, CAST(rn - 1 AS INTEGER) AS position, user_id, helpful_count FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY year, month ORDER BY helpful_count DESC, user_id) AS rn FROM monthly WHERE helpful_count > 0)
  WHERE rn <= 5)
SELECT r.as_of, t.year, t.month, t.position, t.user_id, t.helpful_count,
  CAST(COALESCE((SELECT arg_max(h.running_count, (h.ts, h.seq)) FROM user_hist h WHERE h.user_id = t.user_id AND h.ts <= r.as_of), 0) AS BIGINT) AS all_time_count,
  CASE WHEN COALESCE((SELECT arg_max(h.running_count, (h.ts, h.seq)) FROM user_hist h WHERE h.user_id = t.user_id AND h.ts <= r.as_of), 0) >= 500 THEN 'Hall of Fame' WHEN COALESCE((SELECT arg_max(h.running_count, (h.ts, h.seq)) FROM user_hist h WHERE h.user_id = t.user_id AND h.ts <= r.as_of), 0) >= 250 THEN 'Legend' WHEN COALESCE((SELECT arg_max(h.running_count, (h.ts, h.seq)) FROM user_hist h WHERE h.user_id = t.user_id AND h.ts <= r.as_of), 0) >= 100 THEN 'Champion'
     WHEN COALESCE((SELECT arg_max(h.running_count, (h.ts, h.seq)) FROM user_hist h WHERE h.user_id = t.user_id AND h.ts <= r.as_of), 0) >= 50 THEN 'Expert' WHEN COALESCE((SELECT arg_max(h.running_count, (h.ts, h.seq)) FROM user_hist h WHERE h.user_id = t.user_id AND h.ts <= r.as_of), 0) >= 25 THEN 'Mentor' WHEN COALESCE((SELECT arg_max(h.running_count, (h.ts, h.seq)) FROM user_hist h WHERE h.user_id = t.user_id AND h.ts <= r.as_of), 0) >= 10 THEN 'Helper'
     WHEN COALESCE((SELECT arg_max(h.running_count, (h.ts, h.seq)) FROM user_hist h WHERE h.user_id = t.user_id AND h.ts <= r.as_of), 0) >= 1 THEN 'Contributor' ELSE 'Newcomer' END AS title
FROM runs r JOIN top t USING (year, month)
