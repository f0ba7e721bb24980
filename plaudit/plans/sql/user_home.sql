WITH users AS (SELECT DISTINCT user_id FROM (SELECT DISTINCT ON (seq) * FROM home_opens WHERE ts <= TIMESTAMPTZ '2024-03-01 09:00:00+00') WHERE tab = 'home'), mrank AS (SELECT user_id, helpful_count, RANK() OVER (ORDER BY helpful_count DESC) AS monthly_rank
  FROM monthly WHERE year = 2024 AND month = 3 AND helpful_count > 0),
summary AS (SELECT u.user_id, CASE WHEN COALESCE(a.all_time_count, 0) >= 500 THEN 'Hall of Fame' WHEN COALESCE(a.all_time_count, 0) >= 250 THEN 'Legend' WHEN COALESCE(a.all_time_count, 0) >= 100 THEN 'Champion'
     WHEN COALESCE(a.all_time_count, 0) >= 50 THEN 'Expert' WHEN COALESCE(a.all_time_count, 0) >= 25 THEN 'Mentor' WHEN COALESCE(a.all_time_count, 0) >= 10 THEN 'Helper'
     WHEN COALESCE(a.all_time_count, 0) >= 1 THEN 'Contributor' ELSE 'Newcomer' END AS title,
  COALESCE(a.all_time_count, 0) AS all_time_count, COALESCE(m.helpful_count, 0) AS monthly_count,
  CAST(m.monthly_rank AS BIGINT) AS monthly_rank,
  COALESCE(k.current_streak, 0) AS current_streak, COALESCE(k.longest_streak, 0) AS longest_streak
  FROM users u LEFT JOIN all_time a USING (user_id) LEFT JOIN streaks k USING (user_id) LEFT JOIN mrank m USING (user_id)) SELECT s.*,
  COALESCE((SELECT list({'sender_id': k.sender_id, 'note': k.note, 'created_at': k.ts} ORDER BY k.ts DESC, k.seq DESC)
            FROM (SELECT * FROM kudos k2 WHERE k2.recipient_id = s.user_id ORDER BY k2.ts DESC, k2.seq DESC LIMIT 5) k), []) AS recent
FROM summary s
