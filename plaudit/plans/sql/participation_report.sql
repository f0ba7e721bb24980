WITH cr AS (
  SELECT date_trunc('month', timezone('UTC', ts)) AS m, actor_id AS giver, author_id AS receiver FROM adds
  UNION ALL SELECT date_trunc('month', timezone('UTC', ts)), sender_id, recipient_id FROM kudos),
seen AS (
  SELECT date_trunc('month', timezone('UTC', ts)) AS m, user_id AS u FROM r
  UNION SELECT date_trunc('month', timezone('UTC', ts)), item_user FROM r WHERE item_user <> ''
  UNION SELECT date_trunc('month', timezone('UTC', ts)), user_id FROM c
  UNION SELECT date_trunc('month', timezone('UTC', ts)), recipient_id FROM kudos),
per AS (SELECT m, receiver, COUNT(*) AS n, ROW_NUMBER() OVER (PARTITION BY m ORDER BY COUNT(*) DESC) AS i FROM cr GROUP BY m, receiver)
SELECT CAST(year(m) AS INTEGER) AS year, CAST(month(m) AS INTEGER) AS month, COUNT(*) AS credits,
       COUNT(DISTINCT giver) AS givers, COUNT(DISTINCT receiver) AS receivers,
       (SELECT COUNT(DISTINCT giver) FROM cr a WHERE a.m = x.m AND a.giver NOT IN (SELECT giver FROM cr b WHERE b.m < x.m)) AS new_givers,
       (SELECT COUNT(DISTINCT giver) FROM cr a WHERE a.m = x.m - INTERVAL 1 MONTH AND a.giver NOT IN (SELECT giver FROM cr b WHERE b.m = x.m)) AS lapsed_givers,
       (SELECT COUNT(DISTINCT u) FROM seen s WHERE s.m = x.m) AS seen_people,
       (SELECT SUM(n) FROM per WHERE per.m = x.m AND i <= ceil((SELECT COUNT(*) FROM per p WHERE p.m = x.m) / 10)) / COUNT(*) AS top_tenth_share
FROM cr x GROUP BY m
