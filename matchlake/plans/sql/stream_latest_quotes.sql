WITH v AS (SELECT * FROM odds WHERE value > 1 AND odd_epoch IS NOT NULL),
m AS (
  SELECT match_id, odd_bookmakers, variable, odd_epoch, avg(value) AS value,
    max(odd_epoch) OVER (PARTITION BY match_id, odd_bookmakers, variable) AS top
  FROM v GROUP BY match_id, odd_bookmakers, variable, odd_epoch)
SELECT match_id, odd_bookmakers, variable, odd_epoch, value FROM m WHERE odd_epoch = top
