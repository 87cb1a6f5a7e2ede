WITH played AS (
  SELECT DISTINCT match_id,
    CASE WHEN match_hometeam_score > match_awayteam_score THEN 1
         WHEN match_hometeam_score = match_awayteam_score THEN 0 ELSE 2 END AS result
  FROM fixtures
  WHERE league_id = 148 AND match_status IS NOT NULL AND match_hometeam_score IS NOT NULL
    AND match_awayteam_score IS NOT NULL),
s AS (
  SELECT match_id, odd_bookmakers, odd_epoch,
    avg(CASE WHEN variable = 'odd_1' THEN value END) AS odd_1,
    avg(CASE WHEN variable = 'odd_x' THEN value END) AS odd_x,
    avg(CASE WHEN variable = 'odd_2' THEN value END) AS odd_2
  FROM odds
  WHERE value > 1 AND odd_epoch IS NOT NULL AND variable IN ('odd_1', 'odd_x', 'odd_2')
  GROUP BY match_id, odd_bookmakers, odd_epoch),
c AS (
  SELECT *, row_number() OVER (PARTITION BY match_id, odd_bookmakers
                               ORDER BY odd_epoch DESC) AS rn
  FROM s WHERE odd_1 IS NOT NULL AND odd_x IS NOT NULL AND odd_2 IS NOT NULL),
p AS (
  SELECT c.match_id, c.odd_bookmakers, pl.result,
    (1 / odd_1) / (1 / odd_1 + 1 / odd_x + 1 / odd_2) AS ph,
    (1 / odd_x) / (1 / odd_1 + 1 / odd_x + 1 / odd_2) AS pd,
    (1 / odd_2) / (1 / odd_1 + 1 / odd_x + 1 / odd_2) AS pa
  FROM c JOIN played pl USING (match_id) WHERE rn = 1),
r AS (
  SELECT odd_bookmakers,
    round((power(ph - CASE WHEN result = 1 THEN 1 ELSE 0 END, 2)
         + power(ph + pd - CASE WHEN result IN (0, 1) THEN 1 ELSE 0 END, 2)
         + power(ph + pd + pa - 1, 2)) / 2, 5) AS rps
  FROM p)
SELECT odd_bookmakers, count(*) AS n_matches, avg(rps) AS mean_rps FROM r GROUP BY odd_bookmakers
