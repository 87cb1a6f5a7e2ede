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
  FROM snap)
SELECT * FROM prob
