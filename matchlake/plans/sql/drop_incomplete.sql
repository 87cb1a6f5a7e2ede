SELECT * FROM fixtures
WHERE match_id IS NOT NULL AND epoch IS NOT NULL AND league_id IS NOT NULL
  AND match_status IS NOT NULL AND match_hometeam_id IS NOT NULL
  AND match_hometeam_name IS NOT NULL AND match_hometeam_score IS NOT NULL
  AND match_awayteam_id IS NOT NULL AND match_awayteam_name IS NOT NULL
  AND match_awayteam_score IS NOT NULL
