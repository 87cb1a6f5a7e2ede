WITH l AS (
  SELECT DISTINCT match_id,
    CASE WHEN match_hometeam_score > match_awayteam_score THEN 1
         WHEN match_hometeam_score = match_awayteam_score THEN 0
         WHEN match_hometeam_score < match_awayteam_score THEN 2 END AS result
  FROM fixtures)
SELECT match_id, result,
  CASE WHEN result = 1 THEN 1 ELSE 0 END AS is_home,
  CASE WHEN result = 0 THEN 1 ELSE 0 END AS is_draw,
  CASE WHEN result = 2 THEN 1 ELSE 0 END AS is_away,
  CASE result WHEN 1 THEN 0 WHEN 0 THEN 1 ELSE 2 END AS ordinal
FROM l WHERE result IS NOT NULL
