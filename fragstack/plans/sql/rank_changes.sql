-- Every ranking version with the rank of the player's version before it.
SELECT scd_id, player_id, valid_from, rank,
       lag(rank) OVER w AS previous_rank,
       lag(rank) OVER w - rank AS rank_change,
       valid_to IS NULL AS is_open
FROM ranking_history
WINDOW w AS (PARTITION BY player_id ORDER BY valid_from, scd_id)
