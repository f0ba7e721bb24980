SELECT a AS user_a, b AS user_b, ab AS a_to_b, ba AS b_to_a,
       ba / (SELECT SUM(n) FROM given g WHERE g.receiver = a) AS share_of_a, ab / (SELECT SUM(n) FROM given g WHERE g.receiver = b) AS share_of_b
FROM (SELECT LEAST(giver, receiver) AS a, GREATEST(giver, receiver) AS b,
             CAST(SUM(CASE WHEN giver < receiver THEN n ELSE 0 END) AS BIGINT) AS ab,
             CAST(SUM(CASE WHEN giver > receiver THEN n ELSE 0 END) AS BIGINT) AS ba FROM given GROUP BY 1, 2)
