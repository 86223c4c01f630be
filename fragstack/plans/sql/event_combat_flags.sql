-- Timeline rows with the carried team and 0/1 combat flags.
WITH t AS (
  SELECT *, CASE WHEN event_type_id = 7 THEN TRUE WHEN event_type_id IN (1, 3) THEN FALSE END AS marker,
         string_split_regex(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+') AS toks
  FROM event_log WHERE event_type_id IS NULL OR event_type_id <> 4
), o AS (
  SELECT *, coalesce(last_value(marker IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), FALSE) AS open_before,
         CASE WHEN event_type_id = 7 AND len(toks) >= 4 THEN
           CASE WHEN replace(toks[4], '"', '') = 'TERRORIST' THEN 'T' ELSE replace(toks[4], '"', '') END END AS team_here
  FROM t
  WINDOW w AS (PARTITION BY player_id ORDER BY event_timestamp, event_index, created_at, event_type_id NULLS FIRST, description NULLS FIRST)
), n AS (
  SELECT *, SUM(CASE WHEN marker AND NOT open_before THEN 1 ELSE 0 END) OVER (w ROWS UNBOUNDED PRECEDING) AS k,
         last_value(team_here IGNORE NULLS) OVER (w ROWS UNBOUNDED PRECEDING) AS team,
         row_number() OVER w AS pos
  FROM o
  WINDOW w AS (PARTITION BY player_id ORDER BY event_timestamp, event_index, created_at, event_type_id NULLS FIRST, description NULLS FIRST)
), s AS (
  SELECT *, (CASE WHEN coalesce(marker, FALSE) OR open_before THEN k END)::BIGINT AS game_session,
         CASE WHEN event_type_id = 2 THEN 1 ELSE 0 END AS death,
         CASE WHEN event_type_id = 2 AND toks[-1] = 'awp' THEN 1 ELSE 0 END AS awp_death,
         CASE WHEN event_type_id = 5 THEN 1 ELSE 0 END AS kill,
         CASE WHEN event_type_id = 5 AND len(toks) >= 3 AND toks[-3] = 'headshot' THEN 1 ELSE 0 END AS headshot_kill
  FROM n
)
SELECT player_id, event_timestamp, event_index, event_type_id, description, team,
       death::INTEGER AS death, awp_death::INTEGER AS awp_death, kill::INTEGER AS kill, headshot_kill::INTEGER AS headshot_kill
FROM s
