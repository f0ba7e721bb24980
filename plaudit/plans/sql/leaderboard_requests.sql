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
  FROM req) SELECT seq, ts, user_id, channel_id, year, month, status FROM requests
