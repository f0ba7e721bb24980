SELECT seq, ts, user_id, delta, source, CAST(running_count AS BIGINT) AS running_count FROM user_hist
