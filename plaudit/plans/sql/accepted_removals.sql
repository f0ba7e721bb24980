SELECT seq, ts, message_id, channel_id, actor_id, author_id, delta FROM removals
