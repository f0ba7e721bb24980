SELECT seq, event_id, ts, type, reaction, user_id AS actor_id, item_user AS author_id,
  item.type AS item_type, item.channel AS channel_id, item.ts AS item_ts, item.file AS file_id,
  (seq IS NOT NULL AND ts IS NOT NULL AND type IS NOT NULL AND reaction IS NOT NULL AND user_id IS NOT NULL
   AND type IN ('reaction_added', 'reaction_removed')
   AND (item.type IS DISTINCT FROM 'message' OR (item.channel IS NOT NULL AND item.ts IS NOT NULL))) AS valid
FROM r
