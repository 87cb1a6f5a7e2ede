SELECT DISTINCT * FROM odds
WHERE match_id IN (SELECT match_id FROM fixtures)
  AND odd_epoch IS NOT NULL AND value IS NOT NULL AND value > 1
