WITH a AS (
  SELECT reaction, user_id AS giver, item_user AS receiver, item.channel || '-' || item.ts AS message, reaction IN ('helpful', 'thank-you', 'brilliant', 'clutch') AS tracked
  FROM r WHERE type = 'reaction_added' AND item.type = 'message' AND item.channel IS NOT NULL AND item.ts IS NOT NULL AND item_user <> '' AND item_user <> user_id),
m AS (SELECT message, COUNT(DISTINCT reaction) AS k, MIN(reaction) AS one FROM a WHERE tracked GROUP BY message),
p AS (SELECT receiver, COUNT(DISTINCT reaction) AS k, MIN(reaction) AS one FROM a WHERE tracked GROUP BY receiver)
SELECT a.reaction, a.tracked, COUNT(*) AS adds, COUNT(DISTINCT giver) AS givers, COUNT(DISTINCT receiver) AS receivers, COUNT(DISTINCT message) AS messages,
       COUNT(DISTINCT CASE WHEN m.k IS NULL OR m.k = 1 AND m.one = a.reaction THEN message END) AS new_messages,
       COUNT(DISTINCT CASE WHEN p.k IS NULL OR p.k = 1 AND p.one = a.reaction THEN receiver END) AS new_receivers
FROM a LEFT JOIN m USING (message) LEFT JOIN p USING (receiver) GROUP BY a.reaction, a.tracked
