-- Open ranking versions with rounded headshot and kill-death ratios.
SELECT scd_id, player_id, player_name, rank, kills, deaths, headshots, frags_per_minute,
       CASE WHEN kills IS NULL OR headshots IS NULL OR kills = 0 THEN 1.0::DOUBLE ELSE (((200 * headshots + kills) // (2 * kills)) / 100)::DOUBLE END AS hs_pct,
       CASE WHEN deaths IS NULL OR kills IS NULL OR deaths = 0 THEN 1.0::DOUBLE ELSE (((200 * kills + deaths) // (2 * deaths)) / 100)::DOUBLE END AS kdr
FROM ranking_history
WHERE valid_to IS NULL
