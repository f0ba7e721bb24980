WITH recent AS (SELECT recipient_id, CAST(rn - 1 AS INTEGER) AS position, seq, ts, sender_id, note, channel_id FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY recipient_id ORDER BY ts DESC, seq DESC) AS rn FROM kudos) WHERE rn <= 5) SELECT k.recipient_id, k.position,
  strftime(timezone('UTC', k.ts), '%b ') || CAST(day(timezone('UTC', k.ts)) AS VARCHAR) AS short_date,
  CASE k.position WHEN 0 THEN '🥇' WHEN 1 THEN '🥈' WHEN 2 THEN '🥉' WHEN 3 THEN '4️⃣' WHEN 4 THEN '5️⃣' ELSE '🏅' END AS medal,
  strftime(timezone('UTC', k.ts), '%B') AS month_name,
  CASE WHEN COALESCE(a.all_time_count, 0) = 1 THEN 'appreciation' ELSE 'appreciations' END AS noun
FROM recent k LEFT JOIN all_time a ON a.user_id = k.recipient_id
