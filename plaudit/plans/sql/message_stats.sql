SELECT m.message_id, o.channel_id, o.user_id, m.reaction_count,
  COALESCE((SELECT list(x.level ORDER BY x.level) FROM crossings x WHERE x.message_id = m.message_id), []::INTEGER[]) AS thresholds_sent,
  o.created_at
FROM (SELECT message_id, CAST(arg_max(running_count, (ts, seq)) AS BIGINT) AS reaction_count FROM msg_hist GROUP BY message_id HAVING MAX(delta) > 0) m
JOIN owners o USING (message_id)
