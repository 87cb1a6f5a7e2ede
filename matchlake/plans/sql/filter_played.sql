SELECT * FROM fixtures
WHERE match_status IS NOT NULL AND match_hometeam_score IS NOT NULL
  AND match_awayteam_score IS NOT NULL
