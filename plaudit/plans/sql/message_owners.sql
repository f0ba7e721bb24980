SELECT message_id, channel_id, user_id, created_at FROM owners
