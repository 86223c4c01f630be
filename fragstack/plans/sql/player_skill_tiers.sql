-- Styled players ranked within their style and cut into five tiers.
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
), a AS (
  SELECT player_id, SUM(kills)::BIGINT AS total_kills,
         SUM(CASE WHEN category = 'rifle' THEN kills END) AS rk,
         SUM(CASE WHEN category = 'sniper_rifle' THEN kills END) AS sk
  FROM o GROUP BY player_id
), s AS (
  SELECT player_id, total_kills,
         CASE WHEN total_kills = 0 OR rk IS NULL THEN NULL ELSE (((200 * rk + total_kills) // (2 * total_kills)) / 100)::DOUBLE END AS rifle_share,
         CASE WHEN total_kills = 0 OR sk IS NULL THEN NULL ELSE (((200 * sk + total_kills) // (2 * total_kills)) / 100)::DOUBLE END AS sniper_share
  FROM a
), styles AS (
  SELECT *, CASE WHEN rifle_share >= 0.7::DOUBLE THEN 'rifle_strong'
                 WHEN sniper_share >= 0.7::DOUBLE THEN 'sniper_strong'
                 WHEN sniper_share >= 0.5::DOUBLE AND sniper_share - rifle_share >= 0.2::DOUBLE THEN 'sniper_soft'
                 WHEN rifle_share >= 0.5::DOUBLE AND rifle_share - sniper_share >= 0.2::DOUBLE THEN 'rifle_soft'
                 ELSE 'mixed' END AS play_style
  FROM s
), p AS (
  SELECT r.player_id, s.play_style, r.rank
  FROM ranking_history r JOIN styles s ON r.player_id = s.player_id
  WHERE r.valid_to IS NULL
  QUALIFY row_number() OVER (PARTITION BY r.player_id ORDER BY r.valid_from DESC, r.scd_id DESC) = 1
), t AS (
  SELECT *, row_number() OVER (PARTITION BY play_style ORDER BY rank, player_id) AS position,
         ntile(5) OVER (PARTITION BY play_style ORDER BY rank, player_id) AS tier
  FROM p
)
SELECT player_id, play_style, rank, position::BIGINT AS position, tier::INTEGER AS tier,
       CASE tier WHEN 1 THEN 'tier 1 (top 20%)' WHEN 2 THEN 'tier 2 (20-40%)' WHEN 3 THEN 'tier 3 (40-60%)'
                 WHEN 4 THEN 'tier 4 (60-80%)' ELSE 'tier 5 (bottom 20%)' END AS player_bucket
FROM t
