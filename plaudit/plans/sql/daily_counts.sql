SELECT user_id, day AS activity_date, CAST(arg_max(rc, (ts, seq)) AS BIGINT) AS reaction_count
FROM (SELECT *, s - LEAST(0, MIN(s) OVER (PARTITION BY user_id, day ORDER BY ts, seq ROWS UNBOUNDED PRECEDING)) AS rc
      FROM (SELECT *, SUM(delta) OVER (PARTITION BY user_id, day ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS s FROM ledger_days))
GROUP BY user_id, day HAVING MAX(delta) > 0
