WITH aud AS (SELECT w.user_id, w.week_start, w.weekly_count,
    CAST(ROW_NUMBER() OVER (ORDER BY w.weekly_count DESC, w.user_id) - 1 AS INTEGER) AS order_pos
  FROM weekly w LEFT JOIN current_settings s USING (user_id)
  WHERE w.week_start = DATE '2024-02-19' AND w.weekly_count > 0 AND COALESCE(s.dm_enabled, TRUE)),
wrank AS (SELECT user_id, RANK() OVER (ORDER BY weekly_count DESC) AS weekly_rank FROM weekly WHERE week_start = DATE '2024-02-19' AND weekly_count > 0)
SELECT d.user_id, d.week_start, d.weekly_count, CAST(w.weekly_rank AS BIGINT) AS weekly_rank,
  COALESCE(k.current_streak, 0) AS current_streak, COALESCE(a.all_time_count, 0) AS all_time_count,
  CASE WHEN COALESCE(a.all_time_count, 0) >= 500 THEN 'Hall of Fame' WHEN COALESCE(a.all_time_count, 0) >= 250 THEN 'Legend' WHEN COALESCE(a.all_time_count, 0) >= 100 THEN 'Champion'
     WHEN COALESCE(a.all_time_count, 0) >= 50 THEN 'Expert' WHEN COALESCE(a.all_time_count, 0) >= 25 THEN 'Mentor' WHEN COALESCE(a.all_time_count, 0) >= 10 THEN 'Helper'
     WHEN COALESCE(a.all_time_count, 0) >= 1 THEN 'Contributor' ELSE 'Newcomer' END AS title
FROM aud d JOIN wrank w USING (user_id) LEFT JOIN streaks k USING (user_id) LEFT JOIN all_time a USING (user_id)
