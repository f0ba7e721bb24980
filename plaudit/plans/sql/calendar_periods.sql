SELECT seq, user_id, delta, day, date_trunc('week', day)::DATE AS week_start,
       CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month FROM ledger_days
