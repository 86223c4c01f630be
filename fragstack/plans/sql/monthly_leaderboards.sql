-- Month-end boards from a calendar of months joined to the versions in force.
WITH months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(valid_from)), date_trunc('month', max(valid_from)), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM ranking_history
), held AS (
  SELECT m.month, v.player_id, v.player_name, v.rank,
         row_number() OVER (PARTITION BY m.month, v.player_id ORDER BY v.valid_from DESC, v.scd_id DESC) AS n
  FROM months m JOIN ranking_history v
    ON v.valid_from < m.month + INTERVAL 1 MONTH AND (v.valid_to IS NULL OR v.valid_to >= m.month + INTERVAL 1 MONTH)
), boards AS (
  SELECT month, player_id, player_name, rank, rank() OVER (PARTITION BY month ORDER BY rank) AS place FROM held WHERE n = 1
)
SELECT b.month, b.player_id, b.player_name, b.rank, b.place, p.place AS previous_place, p.place - b.place AS places_won
FROM boards b LEFT JOIN boards p ON p.player_id = b.player_id AND p.month = b.month - INTERVAL 1 MONTH
