-- Pairs of players who are each other's nemesis in open opponent history.
WITH p AS (
  SELECT player_id, killed_player_id, SUM(deaths) AS d
  FROM opponent_history WHERE valid_to IS NULL GROUP BY player_id, killed_player_id
), n AS (
  SELECT player_id, killed_player_id AS nemesis_id, d
  FROM (SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY d DESC, killed_player_id) AS rn FROM p)
  WHERE rn = 1
)
SELECT a.player_id AS player_a, a.nemesis_id AS player_b, a.d::BIGINT AS a_deaths_by_b, b.d::BIGINT AS b_deaths_by_a
FROM n a JOIN n b ON a.nemesis_id = b.player_id AND b.nemesis_id = a.player_id
WHERE a.player_id < a.nemesis_id
