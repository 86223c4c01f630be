-- Full outer join of the site's daily totals with counts from the distinct events of each Moscow day.
WITH days AS (SELECT DISTINCT player_id, date, kills, deaths, headshots FROM daily_sessions),
logged AS (
  SELECT player_id, CAST(event_timestamp AT TIME ZONE 'Europe/Warsaw' AT TIME ZONE 'Europe/Moscow' AS DATE) AS date,
         count(*) FILTER (event_type_id = 5) AS kills, count(*) FILTER (event_type_id = 2) AS deaths,
         count(*) FILTER (event_type_id = 5 AND string_split_regex(trim(description), '\s+')[-3] = 'headshot') AS headshots
  FROM (SELECT DISTINCT * FROM event_log) WHERE event_type_id IN (2, 5) GROUP BY ALL
)
SELECT player_id, date, d.kills AS session_kills, coalesce(l.kills, 0) AS log_kills,
       d.deaths AS session_deaths, coalesce(l.deaths, 0) AS log_deaths,
       d.headshots AS session_headshots, coalesce(l.headshots, 0) AS log_headshots,
       coalesce(d.kills, 0) = coalesce(l.kills, 0) AND coalesce(d.deaths, 0) = coalesce(l.deaths, 0)
         AND coalesce(d.headshots, 0) = coalesce(l.headshots, 0) AS agrees
FROM days d FULL JOIN logged l USING (player_id, date)
