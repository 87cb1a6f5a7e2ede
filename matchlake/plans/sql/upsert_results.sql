WITH f AS (SELECT DISTINCT * FROM fixtures),
u AS (
  SELECT *, row_number() OVER (PARTITION BY match_id
                               ORDER BY update_time DESC, update_id DESC) AS rn
  FROM (SELECT DISTINCT * FROM match_updates)),
l AS (SELECT * FROM u WHERE rn = 1)
SELECT f.match_id, f.epoch, f.league_id,
  CASE WHEN l.update_id IS NOT NULL THEN l.match_status ELSE f.match_status END AS match_status,
  f.match_hometeam_id, f.match_hometeam_name,
  CASE WHEN l.update_id IS NOT NULL THEN l.match_hometeam_score
       ELSE f.match_hometeam_score END AS match_hometeam_score,
  f.match_awayteam_id, f.match_awayteam_name,
  CASE WHEN l.update_id IS NOT NULL THEN l.match_awayteam_score
       ELSE f.match_awayteam_score END AS match_awayteam_score
FROM f LEFT JOIN l ON f.match_id = l.match_id
