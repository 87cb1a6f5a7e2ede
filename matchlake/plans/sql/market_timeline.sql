WITH f AS (
  SELECT match_id, any_value(epoch) AS epoch, any_value(
    CASE WHEN match_status IS NULL THEN NULL
         WHEN match_hometeam_score > match_awayteam_score THEN 1
         WHEN match_hometeam_score = match_awayteam_score THEN 0
         WHEN match_hometeam_score < match_awayteam_score THEN 2 END) AS result
  FROM fixtures GROUP BY match_id),
s AS (
  SELECT match_id, odd_bookmakers, odd_epoch,
    avg(CASE WHEN variable = 'odd_1' THEN value END) AS odd_1,
    avg(CASE WHEN variable = 'odd_x' THEN value END) AS odd_x,
    avg(CASE WHEN variable = 'odd_2' THEN value END) AS odd_2
  FROM odds
  WHERE value > 1 AND odd_epoch IS NOT NULL AND variable IN ('odd_1', 'odd_x', 'odd_2')
  GROUP BY match_id, odd_bookmakers, odd_epoch),
c AS (
  -- the latest complete quote of every source at each cutoff
  SELECT s.*, f.result, d.lead_days, row_number() OVER (
    PARTITION BY s.match_id, odd_bookmakers, lead_days ORDER BY odd_epoch DESC) AS place
  FROM s JOIN f USING (match_id) CROSS JOIN range(8) d(lead_days)
  WHERE odd_1 + odd_x + odd_2 IS NOT NULL AND odd_epoch < f.epoch - 86400 * lead_days),
m AS (
  SELECT match_id, lead_days, any_value(result) AS result, count(*) AS n_sources,
    avg(1 / odd_1 / (1 / odd_1 + 1 / odd_x + 1 / odd_2)) AS p_home,
    avg(1 / odd_x / (1 / odd_1 + 1 / odd_x + 1 / odd_2)) AS p_draw,
    avg(1 / odd_2 / (1 / odd_1 + 1 / odd_x + 1 / odd_2)) AS p_away
  FROM c WHERE place = 1 GROUP BY match_id, lead_days)
SELECT match_id, CAST(lead_days AS INTEGER) AS lead_days, n_sources, p_home, p_draw, p_away,
  CASE WHEN result IS NOT NULL THEN (power(p_home - CAST(result = 1 AS INTEGER), 2)
    + power(p_home + p_draw - CAST(result IN (0, 1) AS INTEGER), 2)
    + power(p_home + p_draw + p_away - 1, 2)) / 2 END AS rps
FROM m
