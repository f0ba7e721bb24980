WITH gate AS (
  SELECT x.message_id, x.level, o.user_id AS owner_id, x.ts,
         COALESCE((SELECT arg_max(h.dm_enabled, (h.ts, h.seq)) FROM settings_hist h
                   WHERE h.user_id = o.user_id AND (h.ts, h.seq) < (x.ts, x.seq)), TRUE) AS dm_enabled
  FROM crossings x JOIN owners o USING (message_id)) SELECT message_id, level, owner_id AS recipient_id, ts, CASE level WHEN 1 THEN 'Someone found your message helpful! You''re making a difference. 🌟'
  WHEN 5 THEN 'Wow! 5 people found your message helpful! You''re on fire! 🔥'
  WHEN 10 THEN 'Amazing! 10 helpful reactions! You''re a real team asset! 💪'
  WHEN 20 THEN 'Incredible! 20 helpful reactions! You''re a superstar! ⭐'
  ELSE 'Your message just hit ' || level || ' helpful reactions!' END AS text FROM gate WHERE dm_enabled
