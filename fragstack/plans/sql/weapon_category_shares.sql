-- Kills per weapon category of open weapon versions and their share of the player's total.
WITH o AS (
  SELECT h.player_id, h.kills, CASE WHEN n.weapon_name IS NULL THEN NULL
            WHEN n.weapon_name IN ('ak47','aug','famas','galil','m4a1','sg552') THEN 'rifle'
            WHEN n.weapon_name IN ('awp','scout') THEN 'sniper_rifle'
            WHEN n.weapon_name IN ('deagle','elite','fiveseven','glock','p228','usp') THEN 'pistol'
            WHEN n.weapon_name IN ('mac10','mp5navy','p90','tmp','ump45') THEN 'smg'
            WHEN n.weapon_name IN ('m3','xm1014') THEN 'shotgun'
            WHEN n.weapon_name = 'm249' THEN 'machine_gun'
            WHEN n.weapon_name = 'hegrenade' THEN 'grenade'
            WHEN n.weapon_name = 'knife' THEN 'melee'
            ELSE 'other' END AS category
  FROM weapon_history h LEFT JOIN weapon_names n ON h.weapon_id = n.weapon_id
  WHERE h.valid_to IS NULL
), c AS (
  SELECT player_id, category, SUM(kills)::BIGINT AS kills FROM o GROUP BY player_id, category
), t AS (
  SELECT *, SUM(kills) OVER (PARTITION BY player_id) AS total FROM c
)
SELECT player_id, category, kills,
       CASE WHEN total = 0 THEN NULL ELSE (((200 * kills + total) // (2 * total)) / 100)::DOUBLE END AS share
FROM t
