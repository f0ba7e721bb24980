WITH e AS (
  SELECT channel_id, author_id AS user_id, ts, seq, 1 AS delta FROM adds
  UNION ALL SELECT channel_id, author_id, ts, seq, -1 FROM removals WHERE author_id IS NOT NULL
  UNION ALL SELECT channel_id, recipient_id, ts, seq, 1 FROM kudos),
s AS (SELECT *, date_trunc('month', timezone('UTC', ts)) AS m, SUM(delta) OVER (PARTITION BY channel_id, user_id, date_trunc('month', timezone('UTC', ts)) ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS s FROM e),
n AS (SELECT channel_id, m, user_id, CAST(SUM(delta) - LEAST(0, MIN(s)) AS BIGINT) AS n FROM s GROUP BY channel_id, m, user_id HAVING MAX(delta) > 0),
top AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY channel_id, m ORDER BY n DESC, user_id) AS i FROM n WHERE n > 0 QUALIFY i <= 5)
SELECT channel_id, CAST(year(m) AS INTEGER) AS year, CAST(month(m) AS INTEGER) AS month, CAST(i - 1 AS INTEGER) AS position, user_id, n AS helpful_count,
       ['🥇', '🥈', '🥉', '4️⃣', '5️⃣'][i] AS medal,
       CASE WHEN c >= 500 THEN 'Hall of Fame' WHEN c >= 250 THEN 'Legend' WHEN c >= 100 THEN 'Champion' WHEN c >= 50 THEN 'Expert'
            WHEN c >= 25 THEN 'Mentor' WHEN c >= 10 THEN 'Helper' WHEN c >= 1 THEN 'Contributor' ELSE 'Newcomer' END AS title
FROM top LEFT JOIN (SELECT user_id, all_time_count AS c FROM all_time) USING (user_id)
