WITH top AS (SELECT year, month, CAST(rn - 1 AS INTEGER) AS position, user_id, helpful_count FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY year, month ORDER BY helpful_count DESC, user_id) AS rn FROM monthly WHERE helpful_count > 0)
  WHERE rn <= 5), tops AS (SELECT t.year, t.month, t.position, t.user_id, t.helpful_count, COALESCE(a.all_time_count, 0) AS all_time_count
  FROM top t LEFT JOIN all_time a USING (user_id)), board AS (SELECT year, month, strftime(make_date(year, month, 1), '%B') AS month_name, position,
   CASE position WHEN 0 THEN '🥇' WHEN 1 THEN '🥈' WHEN 2 THEN '🥉' WHEN 3 THEN '4️⃣' WHEN 4 THEN '5️⃣' ELSE '🏅' END AS medal, user_id, helpful_count, all_time_count, CASE WHEN all_time_count >= 500 THEN 'Hall of Fame' WHEN all_time_count >= 250 THEN 'Legend' WHEN all_time_count >= 100 THEN 'Champion'
     WHEN all_time_count >= 50 THEN 'Expert' WHEN all_time_count >= 25 THEN 'Mentor' WHEN all_time_count >= 10 THEN 'Helper'
     WHEN all_time_count >= 1 THEN 'Contributor' ELSE 'Newcomer' END AS title FROM tops), req AS (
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
  FROM req)
SELECT q.seq, q.user_id, q.channel_id, q.year, q.month,
       CASE WHEN q.status <> 'ok' THEN q.status WHEN b.position IS NULL THEN 'no_data' ELSE 'rows' END AS answer,
       b.position, b.user_id AS ranked_user_id, b.helpful_count, b.title
FROM requests q LEFT JOIN board b ON q.status = 'ok' AND b.year = q.year AND b.month = q.month
