SELECT seq, ts, message_id, delta, CAST(running_count AS BIGINT) AS running_count FROM msg_hist
