-- The opponent in every kill and death, by name among all players and then among the player's known opponents.
WITH fights AS (
  SELECT player_id, event_timestamp, event_index, created_at, event_type_id,
         nullif(CASE event_type_id WHEN 5 THEN regexp_extract(description, '^I killed (.*) with ', 1, 's')
                                   ELSE regexp_extract(description, '^(.*) killed me with ', 1, 's') END, '') AS opponent_name
  FROM event_log WHERE event_type_id IN (2, 5)
), bearers AS (
  SELECT DISTINCT player_id AS id, replace(player_name, '.', '') AS name FROM ranking_history
), met AS (
  SELECT DISTINCT player_id, opponent_name FROM fights
), found AS (
  SELECT m.player_id, m.opponent_name, COUNT(b.id) AS candidates, COUNT(o.killed_player_id) AS known,
         MIN(b.id) AS any_id, MIN(o.killed_player_id) AS known_id
  FROM met m LEFT JOIN bearers b ON b.name = m.opponent_name AND b.id <> m.player_id
  LEFT JOIN (SELECT DISTINCT player_id, killed_player_id FROM opponent_history) o
    ON o.player_id = m.player_id AND o.killed_player_id = b.id
  GROUP BY ALL
)
SELECT f.player_id, f.event_timestamp, f.event_index, f.created_at, f.event_type_id, f.opponent_name, candidates,
       CASE WHEN candidates = 1 THEN any_id WHEN known = 1 THEN known_id END AS opponent_id
FROM fights f JOIN found r ON r.player_id = f.player_id AND r.opponent_name IS NOT DISTINCT FROM f.opponent_name
