-- Each daily session with the ranking version valid at the end of its date.
WITH c AS (
  SELECT s.player_id, s.date, v.rank, v.headshots, v.kills, v.deaths, v.valid_from,
         row_number() OVER (PARTITION BY s.player_id, s.date ORDER BY v.valid_from DESC NULLS LAST, v.scd_id DESC NULLS LAST) AS rn
  FROM daily_sessions s LEFT JOIN ranking_history v
    ON v.player_id = s.player_id
   AND v.valid_from < CAST(s.date + INTERVAL 1 DAY AS TIMESTAMP)
   AND (v.valid_to IS NULL OR v.valid_to >= CAST(s.date + INTERVAL 1 DAY AS TIMESTAMP))
)
SELECT player_id, date, rank,
       CASE WHEN valid_from IS NULL THEN NULL ELSE CASE WHEN kills IS NULL OR headshots IS NULL OR kills = 0 THEN 1.0::DOUBLE ELSE (((200 * headshots + kills) // (2 * kills)) / 100)::DOUBLE END END AS all_time_hs_pct,
       CASE WHEN valid_from IS NULL THEN NULL ELSE CASE WHEN deaths IS NULL OR kills IS NULL OR deaths = 0 THEN 1.0::DOUBLE ELSE (((200 * kills + deaths) // (2 * deaths)) / 100)::DOUBLE END END AS all_time_kdr
FROM c WHERE rn = 1
