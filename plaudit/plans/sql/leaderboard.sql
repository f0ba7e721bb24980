WITH top AS (SELECT year, month, CAST(rn - 1 AS INTEGER) AS position, user_id, helpful_count FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY year, month ORDER BY helpful_count DESC, user_id) AS rn FROM monthly WHERE helpful_count > 0)
  WHERE rn <= 5), tops AS (SELECT t.year, t.month, t.position, t.user_id, t.helpful_count, COALESCE(a.all_time_count, 0) AS all_time_count
  FROM top t LEFT JOIN all_time a USING (user_id)), board AS (SELECT year, month, strftime(make_date(year, month, 1), '%B') AS month_name, position,
   CASE position WHEN 0 THEN '🥇' WHEN 1 THEN '🥈' WHEN 2 THEN '🥉' WHEN 3 THEN '4️⃣' WHEN 4 THEN '5️⃣' ELSE '🏅' END AS medal, user_id, helpful_count, all_time_count, CASE WHEN all_time_count >= 500 THEN 'Hall of Fame' WHEN all_time_count >= 250 THEN 'Legend' WHEN all_time_count >= 100 THEN 'Champion'
     WHEN all_time_count >= 50 THEN 'Expert' WHEN all_time_count >= 25 THEN 'Mentor' WHEN all_time_count >= 10 THEN 'Helper'
     WHEN all_time_count >= 1 THEN 'Contributor' ELSE 'Newcomer' END AS title FROM tops) SELECT year, month, month_name, position, medal, user_id, helpful_count, all_time_count, title,
  medal || ' <@' || user_id || '> _(' || title || ')_ — ' || helpful_count || ' helpful reaction' || CASE WHEN helpful_count = 1 THEN '' ELSE 's' END AS line
FROM board
