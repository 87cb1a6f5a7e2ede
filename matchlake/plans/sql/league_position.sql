WITH f AS (
  SELECT match_id, any_value(league_id) AS league_id, any_value(epoch) AS epoch,
    any_value(match_hometeam_id) AS home, any_value(match_awayteam_id) AS away,
    any_value(match_hometeam_score) AS home_score, any_value(match_awayteam_score) AS away_score,
    any_value(CAST(make_timestamp(epoch * 1000000) AS DATE)) AS day
  FROM fixtures GROUP BY match_id),
t AS (
  SELECT match_id, league_id, epoch, isoyear(day) - CAST(week(day) < 27 AS INTEGER) AS season,
    side.home_away, side.team_id, side.scored, side.conceded
  FROM (SELECT *, unnest([
    {'home_away': 'Home', 'team_id': home, 'scored': home_score, 'conceded': away_score},
    {'home_away': 'Away', 'team_id': away, 'scored': away_score, 'conceded': home_score}]) AS side FROM f)),
standing AS (
  -- every team of the season as it stands before each fixture
  SELECT t.match_id, o.team_id, count(p.match_id) AS played,
    coalesce(sum(CASE WHEN p.scored > p.conceded THEN 3 WHEN p.scored = p.conceded THEN 1 ELSE 0 END)
      FILTER (p.match_id IS NOT NULL), 0) AS points,
    coalesce(sum(p.scored - p.conceded), 0) AS goal_diff, coalesce(sum(p.scored), 0) AS goals_for
  FROM (SELECT DISTINCT match_id, league_id, season, epoch FROM t) t
  JOIN (SELECT DISTINCT league_id, season, team_id FROM t) o USING (league_id, season)
  LEFT JOIN t p ON p.league_id = t.league_id AND p.season = t.season AND p.team_id = o.team_id
    AND p.epoch < t.epoch AND p.scored IS NOT NULL AND p.conceded IS NOT NULL
  GROUP BY t.match_id, o.team_id)
SELECT t.match_id, t.home_away, t.team_id, own.played, CAST(own.points AS BIGINT) AS points,
  CAST(own.goal_diff AS BIGINT) AS goal_diff, CAST(own.goals_for AS BIGINT) AS goals_for,
  CAST(1 + (SELECT count(*) FROM standing s WHERE s.match_id = t.match_id
    AND (s.points, s.goal_diff, s.goals_for) > (own.points, own.goal_diff, own.goals_for)) AS INTEGER) AS position
FROM t JOIN standing own USING (match_id, team_id)
