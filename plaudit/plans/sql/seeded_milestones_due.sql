SELECT user_id, CAST(level AS INTEGER) AS level, CAST(COALESCE(all_time_count, 0) AS BIGINT) AS all_time_count
FROM stored_user_stats, (VALUES (10), (25), (50), (100), (250), (500)) t(level)
WHERE COALESCE(all_time_count, 0) >= level
  AND COALESCE(CASE level WHEN 10 THEN milestone_10_sent WHEN 25 THEN milestone_25_sent WHEN 50 THEN milestone_50_sent
                          WHEN 100 THEN milestone_100_sent WHEN 250 THEN milestone_250_sent ELSE milestone_500_sent END, 0) <> 1
