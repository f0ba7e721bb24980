WITH b AS (SELECT user_id, seq, delta, ts, MAX(ts) OVER (PARTITION BY user_id ORDER BY seq) AS booked FROM ledger),
e AS (
  SELECT 1 AS side, user_id, seq, delta, seq AS place, g AS grain, CAST(date_trunc(g, timezone('UTC', booked)) AS DATE) AS period_start FROM b, unnest(['day', 'week', 'month']) x(g)
  UNION ALL
  SELECT 2, user_id, seq, delta, ROW_NUMBER() OVER (ORDER BY ts, seq), g, CAST(date_trunc(g, timezone('UTC', ts)) AS DATE) FROM b, unnest(['day', 'week', 'month']) x(g)),
s AS (SELECT *, SUM(delta) OVER (PARTITION BY side, user_id, grain, period_start ORDER BY place ROWS UNBOUNDED PRECEDING) AS s FROM e),
n AS (SELECT side, user_id, grain, period_start, CAST(SUM(delta) - LEAST(0, MIN(s)) AS BIGINT) AS n FROM s GROUP BY ALL HAVING MAX(delta) > 0)
SELECT user_id, grain, period_start, MAX(CASE WHEN side = 1 THEN n END) AS booked_count, MAX(CASE WHEN side = 2 THEN n END) AS correct_count
FROM n GROUP BY user_id, grain, period_start HAVING booked_count IS DISTINCT FROM correct_count
