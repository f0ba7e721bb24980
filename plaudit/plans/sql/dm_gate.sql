WITH gate AS (
  SELECT x.message_id, x.level, o.user_id AS owner_id, x.ts,
         COALESCE((SELECT arg_max(h.dm_enabled, (h.ts, h.seq)) FROM settings_hist h
                   WHERE h.user_id = o.user_id AND (h.ts, h.seq) < (x.ts, x.seq)), TRUE) AS dm_enabled
  FROM crossings x JOIN owners o USING (message_id)) SELECT message_id, level, owner_id, ts, dm_enabled FROM gate
