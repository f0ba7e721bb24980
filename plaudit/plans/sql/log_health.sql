WITH rows AS (
  SELECT 'reaction_events' AS log_name, seq, ts, event_id FROM reaction_events
  UNION ALL SELECT 'slash_commands', seq, ts, NULL FROM slash_commands
  UNION ALL SELECT 'home_opens', seq, ts, event_id FROM home_opens),
d AS (SELECT log_name, seq, ts, event_id, COUNT(*) AS n, CAST(timezone('UTC', ts) AS DATE) AS day FROM rows GROUP BY ALL),
t AS (SELECT *, MAX(ts) OVER w AS before, ROW_NUMBER() OVER (PARTITION BY log_name, event_id ORDER BY seq) AS delivery FROM d
      WINDOW w AS (PARTITION BY log_name ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
x AS (SELECT *, GREATEST(0, COALESCE(epoch_us(before) - epoch_us(ts), 0)) AS delay,
             CUME_DIST() OVER (PARTITION BY log_name, day ORDER BY GREATEST(0, COALESCE(epoch_us(before) - epoch_us(ts), 0))) AS part FROM t)
SELECT log_name, day, COUNT(*) AS deliveries, CAST(SUM(n - 1) AS BIGINT) AS repeated_rows,
       CASE WHEN log_name <> 'slash_commands' THEN COUNT(*) FILTER (delivery > 1) END AS redelivered,
       COUNT(*) FILTER (CAST(timezone('UTC', before) AS DATE) > day) AS missed_at_midnight,
       MAX(delay) / 1e6 AS longest_delay_s, MIN(delay) FILTER (part >= 0.99) / 1e6 AS delay_99_s,
       CAST(COALESCE(day - LAG(day) OVER (PARTITION BY log_name ORDER BY day) - 1, 0) AS INTEGER) AS silent_days
FROM x GROUP BY log_name, day
