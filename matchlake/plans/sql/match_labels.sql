SELECT DISTINCT match_id,
  match_hometeam_score + match_awayteam_score AS total_score,
  CASE WHEN match_hometeam_score + match_awayteam_score >= 3 THEN 'over'
       WHEN match_hometeam_score + match_awayteam_score < 3 THEN 'under' END AS over_under,
  CASE WHEN match_hometeam_score > match_awayteam_score THEN 1
       WHEN match_hometeam_score = match_awayteam_score THEN 0
       WHEN match_hometeam_score < match_awayteam_score THEN 2 END AS result,
  match_hometeam_score + match_awayteam_score > 2.5 AS over25
FROM fixtures
