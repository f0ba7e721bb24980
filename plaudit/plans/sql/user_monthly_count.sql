WITH seen AS (SELECT DISTINCT user_id FROM (
  SELECT user_id FROM r UNION ALL SELECT item_user FROM r WHERE item_user IS NOT NULL AND item_user <> ''
  UNION ALL SELECT user_id FROM c UNION ALL SELECT recipient_id FROM kudos) WHERE user_id IS NOT NULL) SELECT s.user_id, 2024 AS year, 3 AS month, COALESCE(m.helpful_count, 0) AS helpful_count
FROM seen s LEFT JOIN (SELECT * FROM monthly WHERE year = 2024 AND month = 3) m USING (user_id)
