SELECT seq, ts, sender_id, recipient_id, note, channel_id FROM kudos
