-- Kills, headshot kills and deaths per player and the weapon that ends the description.
WITH t AS (
  SELECT player_id, event_type_id,
         string_split_regex(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+') AS toks
  FROM event_log
  WHERE event_type_id IN (2, 5) AND description IS NOT NULL
)
SELECT player_id, toks[-1] AS weapon,
       SUM(CASE WHEN event_type_id = 5 THEN 1 ELSE 0 END)::BIGINT AS kills,
       SUM(CASE WHEN event_type_id = 5 AND len(toks) >= 3 AND toks[-3] = 'headshot' THEN 1 ELSE 0 END)::BIGINT AS headshot_kills,
       SUM(CASE WHEN event_type_id = 2 THEN 1 ELSE 0 END)::BIGINT AS deaths
FROM t WHERE toks[-1] <> ''
GROUP BY player_id, toks[-1]
