-- Per player the opponent with most deaths against, from open opponent versions.
WITH p AS (
  SELECT player_id, killed_player_id, SUM(deaths) AS d, SUM(kills) AS k
  FROM opponent_history WHERE valid_to IS NULL GROUP BY player_id, killed_player_id
), r AS (
  SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY d DESC, killed_player_id) AS rn,
         count(*) OVER (PARTITION BY player_id) AS opponents
  FROM p
)
SELECT player_id, killed_player_id AS nemesis_id, d::BIGINT AS deaths, k::BIGINT AS kills, opponents::BIGINT AS opponents
FROM r WHERE rn = 1
