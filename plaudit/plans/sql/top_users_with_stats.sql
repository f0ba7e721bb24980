WITH top AS (SELECT year, month, CAST(rn - 1 AS INTEGER) AS position, user_id, helpful_count FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY year, month ORDER BY helpful_count DESC, user_id) AS rn FROM monthly WHERE helpful_count > 0)
  WHERE rn <= 5), tops AS (SELECT t.year, t.month, t.position, t.user_id, t.helpful_count, COALESCE(a.all_time_count, 0) AS all_time_count
  FROM top t LEFT JOIN all_time a USING (user_id)) SELECT * FROM tops
