SELECT sender_id, CAST(year(t) AS INTEGER) AS year, CAST(month(t) AS INTEGER) AS month, COUNT(*) AS kudos_sent, COUNT(DISTINCT recipient_id) AS recipients
FROM (SELECT sender_id, recipient_id, timezone('UTC', created_at) AS t FROM stored_appreciations WHERE sender_id <> recipient_id AND created_at IS NOT NULL
      UNION ALL SELECT sender_id, recipient_id, timezone('UTC', ts) FROM kudos)
GROUP BY ALL
