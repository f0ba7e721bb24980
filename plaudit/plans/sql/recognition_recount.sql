SELECT COALESCE(g.receiver, t.user_id) AS user_id, COALESCE(g.reactions, 0) AS standing_reactions, COALESCE(g.kudos, 0) AS kudos_received,
       COALESCE(g.n, 0) AS recount, COALESCE(t.all_time_count, 0) AS counted, COALESCE(t.all_time_count, 0) - COALESCE(g.n, 0) AS drift
FROM (SELECT receiver, CAST(SUM(reactions) AS BIGINT) AS reactions, CAST(SUM(kudos) AS BIGINT) AS kudos, CAST(SUM(n) AS BIGINT) AS n
      FROM given GROUP BY receiver) g
FULL JOIN (SELECT * FROM all_time WHERE all_time_count > 0) t ON t.user_id = g.receiver
