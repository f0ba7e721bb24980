SELECT user_id, level, seq, ts, source, count, CASE WHEN count >= 500 THEN 'Hall of Fame' WHEN count >= 250 THEN 'Legend' WHEN count >= 100 THEN 'Champion'
     WHEN count >= 50 THEN 'Expert' WHEN count >= 25 THEN 'Mentor' WHEN count >= 10 THEN 'Helper'
     WHEN count >= 1 THEN 'Contributor' ELSE 'Newcomer' END AS title FROM (
  SELECT user_id, CAST(running_count AS INTEGER) AS level, arg_min(seq, (ts, seq)) AS seq, MIN(ts) AS ts,
         arg_min(source, (ts, seq)) AS source, CAST(MIN(running_count) AS BIGINT) AS count
  FROM user_hist WHERE delta = 1 AND running_count IN (10, 25, 50, 100, 250, 500)
  GROUP BY user_id, running_count)
