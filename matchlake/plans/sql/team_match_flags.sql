WITH f AS (SELECT DISTINCT * FROM fixtures),
t AS (
  SELECT match_id, 'Home' AS home_away, match_hometeam_id AS team_id,
    match_hometeam_score AS scored, match_awayteam_score AS conceded FROM f
  UNION ALL
  SELECT match_id, 'Away', match_awayteam_id, match_awayteam_score, match_hometeam_score FROM f),
p AS (
  SELECT *, CASE WHEN scored > conceded THEN 3 WHEN scored = conceded THEN 1
                 WHEN scored < conceded THEN 0 END AS point FROM t)
SELECT match_id, home_away, team_id, point,
  CASE WHEN point = 3 THEN 1 ELSE 0 END AS won,
  CASE WHEN point = 1 THEN 1 ELSE 0 END AS draw,
  CASE WHEN point = 0 THEN 1 ELSE 0 END AS lost,
  CASE WHEN conceded = 0 THEN 1 ELSE 0 END AS clean_sheet,
  CASE WHEN scored > 0 THEN 1 ELSE 0 END AS has_scored,
  CASE WHEN scored + conceded > 2 THEN 1 ELSE 0 END AS over25,
  CASE WHEN scored + conceded < 3 THEN 1 ELSE 0 END AS under25
FROM p
