-- Event log without Entry rows, with event names and the calendar day.
SELECT e.player_id, e.event_timestamp, e.event_index, e.event_type_id, k.event, e.description,
       CAST(e.event_timestamp AS DATE) AS day
FROM event_log e LEFT JOIN event_kinds k ON e.event_type_id = k.event_type_id
WHERE e.event_type_id IS NULL OR e.event_type_id <> 4
