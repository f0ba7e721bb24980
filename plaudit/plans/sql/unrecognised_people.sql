WITH cr AS (
  SELECT ts, actor_id AS giver, author_id AS receiver FROM adds UNION ALL SELECT ts, sender_id, recipient_id FROM kudos),
inside AS (SELECT * FROM cr WHERE timezone('UTC', ts) >= '2024-02-01' AND timezone('UTC', ts) < '2024-03-01'),
noticed AS (
  SELECT item_user AS u, COUNT(DISTINCT item.channel || '-' || item.ts) AS n FROM r
  WHERE timezone('UTC', ts) >= '2024-02-01' AND timezone('UTC', ts) < '2024-03-01' AND type = 'reaction_added' AND item.type = 'message'
    AND item_user <> '' AND item_user <> user_id GROUP BY item_user),
gave AS (SELECT giver AS u, COUNT(*) AS n FROM inside GROUP BY giver)
SELECT u AS user_id, COALESCE(g.n, 0) AS credits_given, COALESCE(n.n, 0) AS messages_noticed,
       COALESCE((SELECT CAST(MAX(timezone('UTC', ts)) AS DATE) FROM cr WHERE receiver = u AND timezone('UTC', ts) < '2024-02-01'),
                (SELECT last_reaction_date FROM stored_user_stats s WHERE s.user_id = u)) AS last_recognised
FROM gave g FULL JOIN noticed n USING (u) WHERE u NOT IN (SELECT receiver FROM inside)
