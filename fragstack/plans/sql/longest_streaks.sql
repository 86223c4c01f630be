-- Longest run of consecutive days (and its first date) and of good days per player.
WITH b AS (
  SELECT player_id, CASE WHEN kills IS NULL OR headshots IS NULL OR kills = 0 THEN 1.0::DOUBLE ELSE (((200 * headshots + kills) // (2 * kills)) / 100)::DOUBLE END AS all_time_hs_pct, CASE WHEN deaths IS NULL OR kills IS NULL OR deaths = 0 THEN 1.0::DOUBLE ELSE (((200 * kills + deaths) // (2 * deaths)) / 100)::DOUBLE END AS all_time_kdr
  FROM (SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY valid_from DESC, scd_id DESC) AS rn
        FROM ranking_history WHERE valid_to IS NULL) WHERE rn = 1
), m AS (
  SELECT s.player_id, s.date, s.kills, s.deaths, s.headshots, s.time_played_in_minutes,
         CASE WHEN s.kills IS NULL OR s.headshots IS NULL OR s.kills = 0 THEN 1.0::DOUBLE ELSE (((200 * s.headshots + s.kills) // (2 * s.kills)) / 100)::DOUBLE END AS hs_pct, CASE WHEN s.deaths IS NULL OR s.kills IS NULL OR s.deaths = 0 THEN 1.0::DOUBLE ELSE (((200 * s.kills + s.deaths) // (2 * s.deaths)) / 100)::DOUBLE END AS kdr,
         b.all_time_hs_pct, b.all_time_kdr,
         CASE WHEN s.time_played_in_minutes <= 30 THEN '1-30 min' WHEN s.time_played_in_minutes <= 60 THEN '31-60 min'
              WHEN s.time_played_in_minutes <= 120 THEN '61-120 min' ELSE '120+ min' END AS session_length
  FROM (SELECT DISTINCT * FROM daily_sessions) s JOIN b ON s.player_id = b.player_id
  WHERE s.time_played_in_minutes > 0
), q AS (
  SELECT *, CASE WHEN hs_pct > 0.7::DOUBLE AND kdr > 1.7::DOUBLE THEN 'good'
                 WHEN hs_pct < 0.6::DOUBLE OR kdr < 1.5::DOUBLE THEN 'bad' ELSE 'average' END AS session_quality
  FROM m
), d AS (
  SELECT *, CASE WHEN lag(date) OVER w IS NULL OR date - lag(date) OVER w > 1 THEN 1 ELSE 0 END AS ds,
            CASE WHEN session_quality = 'good' AND coalesce(lag(session_quality) OVER w, '') <> 'good' THEN 1 ELSE 0 END AS gs
  FROM q WINDOW w AS (PARTITION BY player_id ORDER BY date)
), g AS (
  SELECT *, SUM(ds) OVER w AS dgrp, SUM(gs) OVER w AS ggrp
  FROM d WINDOW w AS (PARTITION BY player_id ORDER BY date ROWS UNBOUNDED PRECEDING)
), report AS (
  SELECT player_id, date, kills, deaths, headshots, hs_pct, kdr, all_time_hs_pct, all_time_kdr, session_length,
         session_quality, time_played_in_minutes,
         (CASE WHEN session_quality = 'good' THEN row_number() OVER (PARTITION BY player_id, ggrp, session_quality = 'good' ORDER BY date) END)::BIGINT AS good_session_streak_counter,
         (CASE WHEN session_quality = 'good' THEN ggrp END)::BIGINT AS good_session_streak_group_id,
         row_number() OVER (PARTITION BY player_id, dgrp ORDER BY date)::BIGINT AS date_streak_counter,
         dgrp::BIGINT AS date_streak_group_id
  FROM g
), runs AS (
  SELECT player_id, date_streak_group_id, COUNT(*) AS n, MIN(date) AS start
  FROM report GROUP BY player_id, date_streak_group_id
), best AS (
  SELECT player_id, n, start, row_number() OVER (PARTITION BY player_id ORDER BY n DESC, start) AS rn FROM runs
), good AS (
  SELECT player_id, coalesce(MAX(good_session_streak_counter), 0)::BIGINT AS longest_good_streak
  FROM report GROUP BY player_id
)
SELECT b.player_id, b.n::BIGINT AS longest_date_streak, b.start AS its_start, g.longest_good_streak
FROM best b JOIN good g ON b.player_id = g.player_id WHERE b.rn = 1
