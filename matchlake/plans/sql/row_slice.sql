SELECT CAST(position AS BIGINT) AS position, match_id, epoch, match_hometeam_id,
  match_awayteam_id, match_hometeam_score, match_awayteam_score
FROM (
  SELECT *, row_number() OVER (ORDER BY epoch, match_id) - 1 AS position
  FROM (SELECT DISTINCT * FROM fixtures
        WHERE league_id = 148 AND match_status IS NOT NULL
          AND match_hometeam_score IS NOT NULL AND match_awayteam_score IS NOT NULL)
)
WHERE position >= 40 AND position < 50
