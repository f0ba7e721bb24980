-- Shared definitions for the reference SQL of the recognition jobs (DuckDB dialect).
-- Tables are registered as views under their own names. Times are read in UTC.
r AS (SELECT DISTINCT ON (seq) * FROM reaction_events {cut}),
c AS (SELECT DISTINCT ON (seq) * FROM slash_commands {cut}),
tracked AS (
  SELECT seq, ts, type, reaction, user_id AS actor_id, item_user AS author_id,
         item.channel AS channel_id, item.channel || '-' || item.ts AS message_id
  FROM r
  WHERE reaction IN ('helpful', 'thank-you', 'brilliant', 'clutch')
    AND item.type = 'message' AND item.channel IS NOT NULL AND item.ts IS NOT NULL
),
adds AS (
  SELECT seq, ts, message_id, channel_id, actor_id, author_id, reaction, 1 AS delta
  FROM tracked
  WHERE type = 'reaction_added' AND author_id IS NOT NULL AND author_id <> '' AND actor_id <> author_id
),
removals AS (
  SELECT seq, ts, message_id, channel_id, actor_id, NULLIF(author_id, '') AS author_id, -1 AS delta
  FROM tracked WHERE type = 'reaction_removed'
),
kudos_text AS (
  SELECT seq, ts, user_id, channel_id,
         regexp_replace(text, '^[\s\x0B\p{Z}\x{FEFF}]+|[\s\x0B\p{Z}\x{FEFF}]+$', '', 'g') AS t
  FROM c WHERE command = '/appreciate'
),
kudos AS (
  SELECT seq, ts, user_id AS sender_id,
         regexp_extract(t, '^<@([A-Za-z0-9_]+)\|?[^>]*>', 1) AS recipient_id,
         regexp_replace(regexp_extract(t, '^<@[A-Za-z0-9_]+\|?[^>]*>((?s:.*))$', 1),
                        '^[\s\x0B\p{Z}\x{FEFF}]+|[\s\x0B\p{Z}\x{FEFF}]+$', '', 'g') AS note,
         channel_id
  FROM kudos_text
  WHERE regexp_matches(t, '^<@[A-Za-z0-9_]+\|?[^>]*>')
    AND regexp_extract(t, '^<@([A-Za-z0-9_]+)\|?[^>]*>', 1) <> user_id
),
settings_actions AS (
  SELECT seq, ts, user_id,
         CASE lower(regexp_replace(text, '^[\s\x0B\p{Z}\x{FEFF}]+|[\s\x0B\p{Z}\x{FEFF}]+$', '', 'g'))
              WHEN 'on' THEN 'on' WHEN 'off' THEN 'off' ELSE 'toggle' END AS action
  FROM c WHERE command = '/appreciate-settings'
),
ledger AS (
  SELECT seq, ts, author_id AS user_id, 1 AS delta, 'reaction' AS source FROM adds
  UNION ALL
  SELECT seq, ts, author_id, -1, 'removal' FROM removals WHERE author_id IS NOT NULL
  UNION ALL
  SELECT seq, ts, recipient_id, 1, 'kudos' FROM kudos
),
ledger_days AS (
  SELECT *, CAST(timezone('UTC', ts) AS DATE) AS day FROM ledger
),
-- Floored counters by the closed form: S - least(0, running min of S), per key in (ts, seq) order.
user_run AS (
  SELECT *, SUM(delta) OVER w AS s FROM ledger_days
  WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING)
),
user_hist AS (
  SELECT *, s - LEAST(0, MIN(s) OVER w) AS running_count FROM user_run
  WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING)
),
all_time AS (
  SELECT user_id, CAST(arg_max(running_count, (ts, seq)) AS BIGINT) AS all_time_count
  FROM user_hist GROUP BY user_id HAVING MAX(delta) > 0
),
month_run AS (
  SELECT *, year(day) AS year, month(day) AS month,
         SUM(delta) OVER (PARTITION BY user_id, year(day), month(day) ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS s
  FROM ledger_days
),
monthly AS (
  SELECT user_id, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month,
         CAST(arg_max(rc, (ts, seq)) AS BIGINT) AS helpful_count
  FROM (SELECT *, s - LEAST(0, MIN(s) OVER (PARTITION BY user_id, year, month ORDER BY ts, seq ROWS UNBOUNDED PRECEDING)) AS rc FROM month_run)
  GROUP BY user_id, year, month HAVING MAX(delta) > 0
),
week_run AS (
  SELECT *, date_trunc('week', day)::DATE AS week_start,
         SUM(delta) OVER (PARTITION BY user_id, date_trunc('week', day) ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS s
  FROM ledger_days
),
weekly AS (
  SELECT user_id, week_start, CAST(arg_max(rc, (ts, seq)) AS BIGINT) AS weekly_count
  FROM (SELECT *, s - LEAST(0, MIN(s) OVER (PARTITION BY user_id, week_start ORDER BY ts, seq ROWS UNBOUNDED PRECEDING)) AS rc FROM week_run)
  GROUP BY user_id, week_start HAVING MAX(delta) > 0
),
msg_events AS (
  SELECT seq, ts, message_id, delta FROM adds UNION ALL SELECT seq, ts, message_id, delta FROM removals
),
msg_hist AS (
  SELECT *, s - LEAST(0, MIN(s) OVER (PARTITION BY message_id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING)) AS running_count
  FROM (SELECT *, SUM(delta) OVER (PARTITION BY message_id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS s FROM msg_events)
),
owners AS (
  SELECT message_id, arg_min(channel_id, (ts, seq)) AS channel_id, arg_min(author_id, (ts, seq)) AS user_id,
         MIN(ts) AS created_at
  FROM adds GROUP BY message_id
),
crossings AS (
  SELECT h.message_id, CAST(h.running_count AS INTEGER) AS level, arg_min(h.seq, (h.ts, h.seq)) AS seq,
         MIN(h.ts) AS ts, CAST(MIN(h.running_count) AS BIGINT) AS count
  FROM msg_hist h WHERE h.delta = 1 AND h.running_count IN (1, 5, 10, 20)
  GROUP BY h.message_id, h.running_count
),
settings_hist AS (
  SELECT seq, ts, user_id, action,
         CASE WHEN seg_id = 0 THEN TRUE ELSE (first_value(action) OVER seg = 'on') END
           <> (SUM(CASE WHEN action = 'toggle' THEN 1 ELSE 0 END) OVER seg % 2 = 1) AS dm_enabled
  FROM (SELECT *, COUNT(CASE WHEN action IN ('on', 'off') THEN 1 END)
                    OVER (PARTITION BY user_id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS seg_id
        FROM settings_actions)
  WINDOW seg AS (PARTITION BY user_id, seg_id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING)
),
current_settings AS (
  SELECT user_id, arg_max(dm_enabled, (ts, seq)) AS dm_enabled FROM settings_hist GROUP BY user_id
),
credit_days AS (SELECT DISTINCT user_id, day FROM ledger_days WHERE delta = 1),
runs AS (
  SELECT user_id, grp, COUNT(*) AS len, MAX(day) AS end_day
  FROM (SELECT *, day - CAST(ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY day) AS INTEGER) AS grp FROM credit_days)
  GROUP BY user_id, grp
),
streaks AS (
  SELECT user_id, CAST(arg_max(len, end_day) AS BIGINT) AS current_streak, CAST(MAX(len) AS BIGINT) AS longest_streak,
         MAX(end_day) AS last_reaction_date
  FROM runs GROUP BY user_id
),
-- Credits that stand: reactions without later deliveries whose last change is an add, and kudos.
first_tracked AS (
  SELECT * FROM tracked WHERE seq IN (SELECT MIN(seq) FROM r GROUP BY event_id)
),
given AS (
  SELECT giver, receiver, CAST(SUM(k) AS BIGINT) AS kudos, CAST(SUM(1 - k) AS BIGINT) AS reactions, COUNT(*) AS n FROM (
    SELECT actor_id AS giver, author_id AS receiver, 0 AS k
    FROM (SELECT * FROM first_tracked QUALIFY ROW_NUMBER() OVER (PARTITION BY message_id, actor_id, reaction ORDER BY ts DESC, seq DESC) = 1)
    WHERE type = 'reaction_added' AND author_id <> '' AND author_id <> actor_id
    UNION ALL SELECT sender_id, recipient_id, 1 FROM kudos)
  GROUP BY giver, receiver
)
