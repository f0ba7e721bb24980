SELECT user_id, year, month, helpful_count FROM monthly
