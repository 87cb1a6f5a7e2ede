SELECT * FROM odds
WHERE match_id IN (
  SELECT match_id FROM fixtures
  WHERE league_id = 148 AND epoch > 1514764800 AND epoch < 1575158400
    AND match_status IS NOT NULL AND match_hometeam_score IS NOT NULL
    AND match_awayteam_score IS NOT NULL)
