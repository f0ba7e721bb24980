WITH counts AS (WITH st AS (SELECT id AS message_id, reaction_count AS c0, TRUE AS c0_present FROM stored_messages),
ev AS (SELECT message_id, ts, seq, delta FROM msg_events WHERE ts >= TIMESTAMPTZ '2023-11-01 00:00:00+00'),
h AS (SELECT message_id, SUM(delta) AS tot, MIN(s) AS lo, MAX(delta) AS up FROM (
        SELECT *, SUM(delta) OVER (PARTITION BY message_id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS s FROM ev)
      GROUP BY message_id)
SELECT COALESCE(st.message_id, h.message_id) AS message_id,
       CAST(CASE WHEN h.tot IS NULL THEN COALESCE(st.c0, 0) ELSE h.tot - LEAST(-COALESCE(st.c0, 0), h.lo) END AS BIGINT) AS reaction_count
FROM st FULL JOIN h ON st.message_id = h.message_id
WHERE st.c0_present OR h.up > 0),
own AS (SELECT id AS message_id, channel_id, user_id, created_at FROM stored_messages
        UNION ALL SELECT message_id, channel_id, user_id, created_at FROM owners WHERE message_id NOT IN (SELECT id FROM stored_messages))
SELECT c.message_id, o.channel_id, o.user_id, c.reaction_count, o.created_at FROM counts c LEFT JOIN own o USING (message_id)
