-- Distinct event rows with how often each occurs.
SELECT created_at, player_id, event_timestamp, event_index, event_type_id, description, COUNT(*)::BIGINT AS copies
FROM event_log
GROUP BY created_at, player_id, event_timestamp, event_index, event_type_id, description
