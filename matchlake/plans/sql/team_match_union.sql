WITH f AS (SELECT DISTINCT * FROM fixtures),
c AS (
  SELECT *, make_timestamp(epoch * 1000000) AS ts,
    CAST(CASE WHEN week(CAST(make_timestamp(epoch * 1000000) AS DATE)) < 27
              THEN isoyear(CAST(make_timestamp(epoch * 1000000) AS DATE)) - 1
              ELSE isoyear(CAST(make_timestamp(epoch * 1000000) AS DATE)) END AS INTEGER) AS season
  FROM f)
SELECT match_id, 'Home' AS home_away, match_hometeam_id AS team_id,
  match_hometeam_name AS team_name, season, ts,
  match_hometeam_score AS scored, match_awayteam_score AS conceded FROM c
UNION ALL
SELECT match_id, 'Away', match_awayteam_id, match_awayteam_name, season, ts,
  match_awayteam_score, match_hometeam_score FROM c
