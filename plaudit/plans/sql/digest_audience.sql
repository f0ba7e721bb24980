WITH aud AS (SELECT w.user_id, w.week_start, w.weekly_count,
    CAST(ROW_NUMBER() OVER (ORDER BY w.weekly_count DESC, w.user_id) - 1 AS INTEGER) AS order_pos
  FROM weekly w LEFT JOIN current_settings s USING (user_id)
  WHERE w.week_start = DATE '2024-02-19' AND w.weekly_count > 0 AND COALESCE(s.dm_enabled, TRUE)) SELECT user_id, week_start, weekly_count, order_pos FROM aud
