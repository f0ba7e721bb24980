SELECT as_of, CAST(year(date_trunc('month', d) - INTERVAL 1 DAY) AS INTEGER) AS prev_year,
  CAST(month(date_trunc('month', d) - INTERVAL 1 DAY) AS INTEGER) AS prev_month,
  CAST(date_trunc('week', d) - INTERVAL 7 DAY AS DATE) AS prev_week_start
FROM (SELECT DISTINCT ts AS as_of, CAST(timezone('UTC', ts) AS DATE) AS d FROM slash_commands)
