SELECT x.message_id, x.level, x.seq, x.ts, x.count, o.user_id AS owner_id
FROM crossings x JOIN owners o USING (message_id)
