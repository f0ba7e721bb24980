SELECT message_id, CAST(arg_max(running_count, (ts, seq)) AS BIGINT) AS reaction_count
FROM msg_hist GROUP BY message_id HAVING MAX(delta) > 0
