SELECT user_id, week_start, weekly_count, CAST(RANK() OVER (PARTITION BY week_start ORDER BY weekly_count DESC) AS BIGINT) AS rank
FROM weekly WHERE weekly_count > 0
