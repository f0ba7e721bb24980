SELECT seq, ts, type, reaction, actor_id, author_id, channel_id, message_id FROM tracked
