WITH fx AS (SELECT DISTINCT match_id, epoch, league_id FROM fixtures),
ranked AS (
  SELECT f.*, x.epoch, x.league_id,
    count(*) OVER (PARTITION BY f.forecaster, f.match_id) AS n_submissions,
    row_number() OVER (PARTITION BY f.forecaster, f.match_id
                       ORDER BY f.submitted_epoch DESC, f.forecast_id DESC) AS rn
  FROM forecasts f JOIN fx x USING (match_id)
),
valid AS (
  SELECT *, row_number() OVER (PARTITION BY forecaster, match_id
                               ORDER BY submitted_epoch DESC, forecast_id DESC) AS vrn
  FROM ranked
  WHERE p_home IS NOT NULL AND p_draw IS NOT NULL AND p_away IS NOT NULL
    AND submitted_epoch < epoch),
latest AS (
  SELECT forecaster, match_id, forecast_id, submitted_epoch, p_home, p_draw, p_away,
    n_submissions, epoch, league_id
  FROM valid WHERE vrn = 1),
played AS (
  SELECT DISTINCT match_id,
    CASE WHEN match_hometeam_score > match_awayteam_score THEN 1
         WHEN match_hometeam_score = match_awayteam_score THEN 0 ELSE 2 END AS result
  FROM fixtures
  WHERE match_status IS NOT NULL AND match_hometeam_score IS NOT NULL
    AND match_awayteam_score IS NOT NULL),
scored AS (
  SELECT l.*, p.result,
    round((power(p_home - CASE WHEN result = 1 THEN 1 ELSE 0 END, 2)
         + power(p_home + p_draw - CASE WHEN result IN (0, 1) THEN 1 ELSE 0 END, 2)
         + power(p_home + p_draw + p_away - 1, 2)) / 2, 5) AS rps
  FROM latest l JOIN played p USING (match_id))
, a AS (SELECT * FROM latest WHERE forecaster = 'market_avg'),
b AS (SELECT * FROM latest WHERE forecaster = 'poisson_base')
SELECT a.match_id,
  (0.8 * a.p_home + 2.5 * b.p_home) / 3 AS p_home,
  (0.8 * a.p_draw + 2.5 * b.p_draw) / 3 AS p_draw,
  (0.8 * a.p_away + 2.5 * b.p_away) / 3 AS p_away
FROM a JOIN b USING (match_id)
