-- Players on the server in every hour, counted moment by moment.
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
), nb AS (
  SELECT *, lag(game_session) OVER w AS prev_s, lag(event_timestamp) OVER w AS prev_ts,
         lead(game_session) OVER w AS next_s, lead(pos) OVER w AS next_pos, pos > 1 AS has_prev
  FROM s WINDOW w AS (PARTITION BY player_id ORDER BY pos)
), kept AS (
  SELECT * FROM nb
  WHERE NOT (game_session IS NOT NULL AND (next_pos IS NULL OR next_s IS DISTINCT FROM game_session)
             AND has_prev AND prev_s IS NOT DISTINCT FROM game_session
             AND epoch_us(event_timestamp) - epoch_us(prev_ts) > 300000000)
), durations AS (
  SELECT player_id, game_session, MIN(event_timestamp) AS session_start, MAX(event_timestamp) AS session_end,
         ROUND_EVEN(CAST(epoch_us(MAX(event_timestamp)) - epoch_us(MIN(event_timestamp)) AS DECIMAL(38, 6)) / 60000000, 2)::DOUBLE AS duration_in_minutes
  FROM kept WHERE game_session IS NOT NULL GROUP BY player_id, game_session
), sessions AS (
  SELECT player_id, game_session, session_start, session_end, duration_in_minutes
FROM durations WHERE duration_in_minutes > 1
), hours AS (
  SELECT unnest(generate_series(date_trunc('hour', MIN(session_start)), date_trunc('hour', MAX(session_end)), INTERVAL 1 HOUR)) AS hour
  FROM sessions
), present AS (
  SELECT hour, player_id, greatest(session_start, hour) AS since, session_end,
         epoch_us(least(session_end, hour + INTERVAL 1 HOUR)) - epoch_us(greatest(session_start, hour)) AS micros
  FROM hours JOIN sessions ON session_start < hour + INTERVAL 1 HOUR AND session_end >= hour
), moments AS (
  SELECT m.hour, m.since AS moment, COUNT(DISTINCT p.player_id) AS n
  FROM (SELECT DISTINCT hour, since FROM present) m
  JOIN present p ON p.hour = m.hour AND p.since <= m.since AND p.session_end >= m.since GROUP BY ALL
), peaks AS (
  SELECT hour, moment, n FROM moments QUALIFY row_number() OVER (PARTITION BY hour ORDER BY n DESC, moment) = 1
), totals AS (
  SELECT hour, COUNT(DISTINCT player_id) AS players, SUM(micros) / 60000000 AS player_minutes FROM present GROUP BY hour
)
SELECT hour, coalesce(players, 0) AS players, coalesce(n, 0) AS peak, moment AS peak_at, coalesce(player_minutes, 0)::DOUBLE AS player_minutes
FROM hours LEFT JOIN totals USING (hour) LEFT JOIN peaks USING (hour)
