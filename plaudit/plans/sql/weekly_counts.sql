SELECT user_id, week_start, weekly_count FROM weekly
