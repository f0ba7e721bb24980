WITH notes AS (
  SELECT recipient_id, COALESCE(message, '') AS note FROM stored_appreciations WHERE sender_id <> recipient_id
  UNION ALL SELECT recipient_id, note FROM kudos),
w AS (SELECT recipient_id, unnest(list_distinct(regexp_extract_all(lower(regexp_replace(note, '<[^>]*>', ' ', 'g')), '[\p{L}\p{M}]+'))) AS word FROM notes),
n AS (SELECT recipient_id, word, COUNT(*) AS notes FROM w GROUP BY ALL),
s AS (SELECT *, COUNT(*) OVER (PARTITION BY word) AS people, (SELECT COUNT(DISTINCT recipient_id) FROM n) AS everyone FROM n),
t AS (SELECT *, round(notes * ln(everyone / people), 6) AS score FROM s)
SELECT recipient_id, CAST(ROW_NUMBER() OVER (PARTITION BY recipient_id ORDER BY score DESC, word) - 1 AS INTEGER) AS position, word, notes, people, score
FROM t WHERE score > 0 QUALIFY position < 5
