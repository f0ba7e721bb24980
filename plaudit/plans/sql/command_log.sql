SELECT seq, ts, command, user_id, channel_id, text,
  CASE command WHEN '/appreciate' THEN 'kudos' WHEN '/appreciate-settings' THEN 'settings'
               WHEN '/leaderboard' THEN 'leaderboard' WHEN '/mystats' THEN 'stats' ELSE 'unknown' END AS kind
FROM c
