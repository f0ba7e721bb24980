WITH req AS (
  SELECT seq, ts, user_id, channel_id, arg, day,
         CASE WHEN arg IN ('', 'last') OR arg = 'current' THEN 'ok'
              WHEN regexp_matches(arg, '^[0-9]{4}-[0-9]{1,2}$') AND CAST(regexp_extract(arg, '-([0-9]+)$', 1) AS INTEGER) BETWEEN 1 AND 12 THEN 'ok'
              WHEN regexp_matches(arg, '^[0-9]{4}-[0-9]{1,2}$') THEN 'invalid_month' ELSE 'usage' END AS status
  FROM (SELECT seq, ts, user_id, channel_id, CAST(timezone('UTC', ts) AS DATE) AS day,
               lower(regexp_replace(text, '^[\s\x0B\p{Z}\x{FEFF}]+|[\s\x0B\p{Z}\x{FEFF}]+$', '', 'g')) AS arg
        FROM c WHERE command = '/leaderboard')),
requests AS (
  SELECT seq, ts, user_id, channel_id,
    CAST(CASE WHEN status <> 'ok' THEN NULL WHEN arg IN ('', 'last') THEN year(date_trunc('month', day) - INTERVAL 1 DAY)
              WHEN arg = 'current' THEN year(day) ELSE CAST(regexp_extract(arg, '^([0-9]{4})', 1) AS INTEGER) END AS INTEGER) AS year,
    CAST(CASE WHEN status <> 'ok' THEN NULL WHEN arg IN ('', 'last') THEN month(date_trunc('month', day) - INTERVAL 1 DAY)
              WHEN arg = 'current' THEN month(day) ELSE CAST(regexp_extract(arg, '-([0-9]+)$', 1) AS INTEGER) END AS INTEGER) AS month,
    status
  FROM req),
mc AS MATERIALIZED (SELECT user_id, year, month, ts, seq,
    s - LEAST(0, MIN(s) OVER (PARTITION BY user_id, year, month ORDER BY ts, seq ROWS UNBOUNDED PRECEDING)) AS rc FROM month_run),
ok AS (SELECT * FROM requests WHERE status = 'ok'),
st AS (SELECT q.seq, x.user_id, arg_max(x.rc, (x.ts, x.seq)) AS v
       FROM ok q JOIN mc x ON x.year = q.year AND x.month = q.month AND (x.ts, x.seq) < (q.ts, q.seq)
       GROUP BY q.seq, x.user_id),
top AS (SELECT seq, user_id, v, CAST(ROW_NUMBER() OVER (PARTITION BY seq ORDER BY v DESC, user_id) - 1 AS INTEGER) AS position
        FROM st WHERE v > 0 QUALIFY position < 5),
rows AS (SELECT q.seq, q.user_id, q.channel_id, q.year, q.month, 'rows' AS answer, t.position, t.user_id AS ranked_user_id,
           CAST(t.v AS BIGINT) AS helpful_count,
           CASE WHEN COALESCE((SELECT arg_max(h.running_count, (h.ts, h.seq)) FROM user_hist h WHERE h.user_id = t.user_id AND (h.ts, h.seq) < (q.ts, q.seq)), 0) >= 500 THEN 'Hall of Fame' WHEN COALESCE((SELECT arg_max(h.running_count, (h.ts, h.seq)) FROM user_hist h WHERE h.user_id = t.user_id AND (h.ts, h.seq) < (q.ts, q.seq)), 0) >= 250 THEN 'Legend' WHEN COALESCE((SELECT arg_max(h.running_count, (h.ts, h.seq)) FROM user_hist h WHERE h.user_id = t.user_id AND (h.ts, h.seq) < (q.ts, q.seq)), 0) >= 100 THEN 'Champion'
     WHEN COALESCE((SELECT arg_max(h.running_count, (h.ts, h.seq)) FROM user_hist h WHERE h.user_id = t.user_id AND (h.ts, h.seq) < (q.ts, q.seq)), 0) >= 50 THEN 'Expert' WHEN COALESCE((SELECT arg_max(h.running_count, (h.ts, h.seq)) FROM user_hist h WHERE h.user_id = t.user_id AND (h.ts, h.seq) < (q.ts, q.seq)), 0) >= 25 THEN 'Mentor' WHEN COALESCE((SELECT arg_max(h.running_count, (h.ts, h.seq)) FROM user_hist h WHERE h.user_id = t.user_id AND (h.ts, h.seq) < (q.ts, q.seq)), 0) >= 10 THEN 'Helper'
     WHEN COALESCE((SELECT arg_max(h.running_count, (h.ts, h.seq)) FROM user_hist h WHERE h.user_id = t.user_id AND (h.ts, h.seq) < (q.ts, q.seq)), 0) >= 1 THEN 'Contributor' ELSE 'Newcomer' END AS title
         FROM ok q JOIN top t USING (seq))
SELECT * FROM rows
UNION ALL
SELECT seq, user_id, channel_id, year, month, 'no_data', NULL, NULL, NULL, NULL FROM ok WHERE seq NOT IN (SELECT seq FROM rows)
UNION ALL
SELECT seq, user_id, channel_id, year, month, status, NULL, NULL, NULL, NULL FROM requests WHERE status <> 'ok'
