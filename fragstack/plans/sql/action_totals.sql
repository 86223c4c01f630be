-- Total count and distinct players per action id of open action versions.
SELECT h.action_id, k.action, SUM(h.value)::BIGINT AS total, COUNT(DISTINCT h.player_id)::BIGINT AS players
FROM action_history h LEFT JOIN action_kinds k ON h.action_id = k.action_id
WHERE h.valid_to IS NULL
GROUP BY h.action_id, k.action
