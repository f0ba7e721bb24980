WITH st AS (SELECT id AS message_id, COALESCE(reaction_count, 0) AS c0, user_id,
    [l FOR l IN [1, 5, 10, 20] IF (l = 1 AND threshold_1_sent = 1) OR (l = 5 AND threshold_5_sent = 1)
                              OR (l = 10 AND threshold_10_sent = 1) OR (l = 20 AND threshold_20_sent = 1)] AS sent
  FROM stored_messages),
ev AS (SELECT message_id, ts, seq, delta FROM msg_events WHERE ts >= TIMESTAMPTZ '2023-11-01 00:00:00+00'),
h AS (SELECT e.*, e.s - LEAST(-COALESCE(st.c0, 0), MIN(e.s) OVER (PARTITION BY e.message_id ORDER BY e.ts, e.seq ROWS UNBOUNDED PRECEDING)) AS cnt,
             st.sent
      FROM (SELECT *, SUM(delta) OVER (PARTITION BY message_id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS s FROM ev) e
      LEFT JOIN st USING (message_id)),
lv AS (SELECT * FROM (VALUES (1), (5), (10), (20)) t(level)),
fired AS (SELECT h.message_id, CAST(lv.level AS INTEGER) AS level, arg_min(h.seq, (h.ts, h.seq)) AS seq, MIN(h.ts) AS ts,
                 CAST(arg_min(h.cnt, (h.ts, h.seq)) AS BIGINT) AS count
          FROM h JOIN lv ON h.cnt >= lv.level
          WHERE h.delta = 1 AND NOT list_contains(COALESCE(h.sent, []::INTEGER[]), lv.level)
          GROUP BY h.message_id, lv.level)
SELECT f.message_id, f.level, f.seq, f.ts, f.count,
       COALESCE((SELECT s.user_id FROM stored_messages s WHERE s.id = f.message_id), o.user_id) AS owner_id
FROM fired f LEFT JOIN owners o USING (message_id)
