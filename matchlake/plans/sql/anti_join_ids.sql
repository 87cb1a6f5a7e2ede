SELECT * FROM fixtures
WHERE match_id NOT IN (
  SELECT match_id FROM fixtures
  WHERE league_id = 148 AND epoch BETWEEN 1576800000 AND 1577145600)
