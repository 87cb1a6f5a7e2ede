WITH
ids AS (
  SELECT DISTINCT match_id FROM fixtures
  WHERE league_id = 148 AND epoch > 1514764800 AND epoch < 1575158400
    AND match_status IS NOT NULL AND match_hometeam_score IS NOT NULL
    AND match_awayteam_score IS NOT NULL),
s3 AS (
  SELECT match_id, odd_bookmakers, odd_epoch,
    avg(CASE WHEN variable = 'odd_1' THEN value END) AS odd_1,
    avg(CASE WHEN variable = 'odd_x' THEN value END) AS odd_x,
    avg(CASE WHEN variable = 'odd_2' THEN value END) AS odd_2
  FROM odds
  WHERE value > 1 AND odd_epoch IS NOT NULL AND variable IN ('odd_1', 'odd_x', 'odd_2')
    AND match_id IN (SELECT match_id FROM ids)
  GROUP BY match_id, odd_bookmakers, odd_epoch),
closing AS (
  SELECT DISTINCT match_id, odd_bookmakers FROM s3
  WHERE odd_1 IS NOT NULL AND odd_x IS NOT NULL AND odd_2 IS NOT NULL),
sources AS (
  SELECT odd_bookmakers, count(*) AS n_matches,
    (SELECT count(DISTINCT match_id) FROM closing) AS total_matches,
    count(*) / (SELECT count(DISTINCT match_id) FROM closing) AS ratio
  FROM closing GROUP BY odd_bookmakers
  HAVING count(*) / (SELECT count(DISTINCT match_id) FROM closing) > 0.975)
SELECT * FROM sources
