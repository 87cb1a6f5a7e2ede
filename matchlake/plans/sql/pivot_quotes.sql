SELECT match_id, odd_bookmakers, odd_epoch,
  avg(CASE WHEN variable = 'odd_1' THEN value END) AS odd_1,
  avg(CASE WHEN variable = 'odd_x' THEN value END) AS odd_x,
  avg(CASE WHEN variable = 'odd_2' THEN value END) AS odd_2,
  avg(CASE WHEN variable = 'bts_yes' THEN value END) AS bts_yes,
  avg(CASE WHEN variable = 'bts_no' THEN value END) AS bts_no,
  avg(CASE WHEN variable = 'o+1.5' THEN value END) AS o_1_5,
  avg(CASE WHEN variable = 'u+1.5' THEN value END) AS u_1_5,
  avg(CASE WHEN variable = 'o+2.5' THEN value END) AS o_2_5,
  avg(CASE WHEN variable = 'u+2.5' THEN value END) AS u_2_5,
  avg(CASE WHEN variable = 'o+3.5' THEN value END) AS o_3_5,
  avg(CASE WHEN variable = 'u+3.5' THEN value END) AS u_3_5,
  avg(CASE WHEN variable = 'o+4.5' THEN value END) AS o_4_5,
  avg(CASE WHEN variable = 'u+4.5' THEN value END) AS u_4_5
FROM odds
WHERE value > 1 AND odd_epoch IS NOT NULL
  AND variable IN ('odd_1', 'odd_x', 'odd_2', 'bts_yes', 'bts_no', 'o+1.5', 'u+1.5',
                   'o+2.5', 'u+2.5', 'o+3.5', 'u+3.5', 'o+4.5', 'u+4.5')
GROUP BY match_id, odd_bookmakers, odd_epoch
