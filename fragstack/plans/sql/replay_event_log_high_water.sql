-- Rows a strict per-player high-water-mark append keeps, load by load: a row is kept unless an
-- earlier load of the player already holds an event at or after its time.
SELECT e.*
FROM event_log e
WHERE NOT EXISTS (
  SELECT 1 FROM event_log p
  WHERE p.player_id = e.player_id AND p.created_at < e.created_at AND p.event_timestamp >= e.event_timestamp
)
