-- Kills, deaths and kill-death ratio over the trailing 7 and 30 calendar days per player and date.
WITH d AS (SELECT DISTINCT player_id, date, kills, deaths FROM daily_sessions), w AS (
  SELECT d.player_id, d.date,
         (SELECT SUM(e.kills) FROM d e WHERE e.player_id = d.player_id AND e.date BETWEEN d.date - 6 AND d.date)::BIGINT AS kills_7d,
         (SELECT SUM(e.deaths) FROM d e WHERE e.player_id = d.player_id AND e.date BETWEEN d.date - 6 AND d.date)::BIGINT AS deaths_7d,
         (SELECT SUM(e.kills) FROM d e WHERE e.player_id = d.player_id AND e.date BETWEEN d.date - 29 AND d.date)::BIGINT AS kills_30d,
         (SELECT SUM(e.deaths) FROM d e WHERE e.player_id = d.player_id AND e.date BETWEEN d.date - 29 AND d.date)::BIGINT AS deaths_30d
  FROM d
)
SELECT player_id, date, kills_7d, deaths_7d, CASE WHEN deaths_7d IS NULL OR kills_7d IS NULL OR deaths_7d = 0 THEN 1.0::DOUBLE ELSE (((200 * kills_7d + deaths_7d) // (2 * deaths_7d)) / 100)::DOUBLE END AS kdr_7d,
       kills_30d, deaths_30d, CASE WHEN deaths_30d IS NULL OR kills_30d IS NULL OR deaths_30d = 0 THEN 1.0::DOUBLE ELSE (((200 * kills_30d + deaths_30d) // (2 * deaths_30d)) / 100)::DOUBLE END AS kdr_30d
FROM w
