WITH fx AS (
  SELECT DISTINCT match_id, epoch FROM fixtures
  WHERE league_id = 148 AND epoch BETWEEN 1576800000 AND 1577145600),
c AS (
  SELECT f.*, row_number() OVER (PARTITION BY f.forecaster, f.match_id
                                 ORDER BY f.submitted_epoch DESC, f.forecast_id DESC) AS rn
  FROM forecasts f JOIN fx USING (match_id)
  WHERE f.submitted_epoch < fx.epoch),
t AS (
  SELECT forecaster, match_id,
    concat_ws(',', CAST(match_id AS VARCHAR),
      coalesce(CAST(p_home AS VARCHAR), 'NaN'), coalesce(CAST(p_draw AS VARCHAR), 'NaN'),
      coalesce(CAST(p_away AS VARCHAR), 'NaN')) AS g
  FROM c WHERE rn = 1)
SELECT forecaster, string_agg(g, ',' ORDER BY match_id) AS submission FROM t GROUP BY forecaster
