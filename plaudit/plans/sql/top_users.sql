WITH top AS (SELECT year, month, CAST(rn - 1 AS INTEGER) AS position, user_id, helpful_count FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY year, month ORDER BY helpful_count DESC, user_id) AS rn FROM monthly WHERE helpful_count > 0)
  WHERE rn <= 5) SELECT year, month, position, user_id, helpful_count FROM top
