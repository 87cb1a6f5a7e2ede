WITH snap AS (
  SELECT match_id, odd_bookmakers, odd_epoch, variable, avg(value) AS odds,
    CASE WHEN variable IN ('odd_1', 'odd_x', 'odd_2') THEN '1x2'
         WHEN variable IN ('bts_yes', 'bts_no') THEN 'bts'
         ELSE substr(variable, 3) END AS market
  FROM odds
  WHERE value > 1 AND odd_epoch IS NOT NULL
    AND variable IN ('odd_1', 'odd_x', 'odd_2', 'bts_yes', 'bts_no', 'o+1.5', 'u+1.5',
                     'o+2.5', 'u+2.5', 'o+3.5', 'u+3.5', 'o+4.5', 'u+4.5')
  GROUP BY match_id, odd_bookmakers, odd_epoch, variable),
prob AS (
  SELECT match_id, odd_bookmakers, odd_epoch, variable,
    (1.0 / odds) / sum(1.0 / odds) OVER (
      PARTITION BY match_id, odd_bookmakers, odd_epoch, market) AS prob
  FROM snap),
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
  HAVING count(*) / (SELECT count(DISTINCT match_id) FROM closing) > 0.975),
sprob AS (
  SELECT * FROM prob WHERE odd_bookmakers IN (SELECT odd_bookmakers FROM sources)),
feat AS (
  SELECT match_id, odd_bookmakers, variable,
    min(prob) AS "min", max(prob) AS "max",
    arg_min(prob, odd_epoch) AS "first", arg_max(prob, odd_epoch) AS "last",
    avg(prob) AS "mean"
  FROM sprob GROUP BY match_id, odd_bookmakers, variable),
features AS (
  SELECT match_id, odd_bookmakers, variable, stat, value
  FROM feat UNPIVOT (value FOR stat IN ("min", "max", "first", "last", "mean")))
,
means AS (
  SELECT match_id, variable, stat, avg(value) AS value, count(value) AS n_sources
  FROM features GROUP BY match_id, variable, stat),
kept AS (
  SELECT odd_bookmakers, variable, stat, count(value) AS n_present,
    (SELECT count(DISTINCT match_id) FROM features) AS n_rows
  FROM features GROUP BY odd_bookmakers, variable, stat
  HAVING (SELECT count(DISTINCT match_id) FROM features) - count(value)
         < 0.15 * (SELECT count(DISTINCT match_id) FROM features)),
cand AS (
  SELECT fx.match_id, k.odd_bookmakers, k.variable, k.stat,
    coalesce(f.value, m.value) AS value
  FROM (SELECT DISTINCT match_id FROM features) fx
  CROSS JOIN kept k
  LEFT JOIN features f ON f.match_id = fx.match_id AND f.odd_bookmakers = k.odd_bookmakers
    AND f.variable = k.variable AND f.stat = k.stat
  LEFT JOIN means m ON m.match_id = fx.match_id AND m.variable = k.variable AND m.stat = k.stat),
filled AS (
  SELECT * FROM cand
  WHERE match_id NOT IN (SELECT match_id FROM cand WHERE value IS NULL))
SELECT * FROM kept
