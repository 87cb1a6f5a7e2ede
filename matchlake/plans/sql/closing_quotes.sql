WITH s AS (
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
  FROM s WHERE odd_1 IS NOT NULL AND odd_x IS NOT NULL AND odd_2 IS NOT NULL)
SELECT match_id, odd_bookmakers, odd_epoch, odd_1, odd_x, odd_2 FROM c WHERE rn = 1
