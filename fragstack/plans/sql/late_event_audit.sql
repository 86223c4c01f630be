-- Per player and load: rows loaded, rows a strict high-water append loses, and the mark before the load.
WITH loads AS (
  SELECT player_id, created_at, COUNT(*) AS rows_loaded, MAX(event_timestamp) AS load_max
  FROM event_log GROUP BY player_id, created_at
), marks AS (
  SELECT l.player_id, l.created_at, l.rows_loaded,
         (SELECT MAX(p.event_timestamp) FROM event_log p
           WHERE p.player_id = l.player_id AND p.created_at < l.created_at) AS max_before
  FROM loads l
)
SELECT m.player_id, m.created_at, m.rows_loaded::BIGINT AS rows_loaded,
       (SELECT COUNT(*) FROM event_log e
         WHERE e.player_id = m.player_id AND e.created_at = m.created_at
           AND m.max_before IS NOT NULL AND e.event_timestamp <= m.max_before)::BIGINT AS rows_late,
       m.max_before
FROM marks m
