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
  WHERE match_id NOT IN (SELECT match_id FROM cand WHERE value IS NULL)),
f AS (SELECT DISTINCT * FROM fixtures),
t AS (
  SELECT match_id, epoch, 'Home' AS home_away, match_hometeam_id AS team_id,
    match_hometeam_score AS scored, match_awayteam_score AS conceded FROM f
  UNION ALL
  SELECT match_id, epoch, 'Away', match_awayteam_id, match_awayteam_score,
    match_hometeam_score FROM f),
s AS (
  SELECT *,
    CAST(CASE WHEN week(CAST(make_timestamp(epoch * 1000000) AS DATE)) < 27
              THEN isoyear(CAST(make_timestamp(epoch * 1000000) AS DATE)) - 1
              ELSE isoyear(CAST(make_timestamp(epoch * 1000000) AS DATE)) END AS INTEGER) AS season,
    CASE WHEN scored > conceded THEN 3 WHEN scored = conceded THEN 1
         WHEN scored < conceded THEN 0 END AS point
  FROM t),
r AS (
  SELECT *,
    CASE WHEN point = 3 THEN 1 ELSE 0 END AS won,
    CASE WHEN point = 1 THEN 1 ELSE 0 END AS draw,
    CASE WHEN point = 0 THEN 1 ELSE 0 END AS lost,
    CASE WHEN conceded = 0 THEN 1 ELSE 0 END AS clean_sheet,
    CASE WHEN scored + conceded > 2 THEN 1 ELSE 0 END AS over25,
    CASE WHEN scored + conceded < 3 THEN 1 ELSE 0 END AS under25
  FROM s),
w AS (
  SELECT match_id, home_away, team_id,
    CAST(lag(point) OVER st AS DOUBLE) AS point1,
    CAST(lag(scored) OVER st AS DOUBLE) AS goal_scored1,
    CAST(lag(conceded) OVER st AS DOUBLE) AS goal_conceded1,
    avg(point) OVER st5 AS point5,
    avg(scored) OVER st5 AS goal_scored5,
    avg(conceded) OVER st5 AS goal_conceded5,
    avg(clean_sheet) OVER st5 AS clean_sheet5,
    avg(over25) OVER st5 AS over25_ratio5,
    avg(under25) OVER st5 AS under25_ratio5,
    avg(point) OVER stx AS performance_season,
    avg(draw) OVER tx AS draw_ratio,
    avg(won) OVER tx AS win_ratio,
    avg(lost) OVER tx AS lost_ratio,
    avg(over25) OVER stx AS over25_ratio,
    avg(under25) OVER stx AS under25_ratio,
    avg(draw) OVER stx AS draw_ratio_season,
    avg(won) OVER stx AS win_ratio_season,
    avg(lost) OVER stx AS lost_ratio_season,
    avg(over25) OVER stx AS over25_ratio_season,
    avg(under25) OVER stx AS under25_ratio_season,
    CAST(lag(point) OVER stp AS DOUBLE) AS point1_pos,
    CAST(lag(scored) OVER stp AS DOUBLE) AS goal_scored1_pos,
    CAST(lag(conceded) OVER stp AS DOUBLE) AS goal_conceded1_pos,
    avg(draw) OVER tpx AS draw_ratio_pos,
    avg(won) OVER tpx AS win_ratio_pos,
    avg(lost) OVER tpx AS lost_ratio_pos,
    avg(draw) OVER stpx AS draw_ratio_season_pos,
    avg(won) OVER stpx AS win_ratio_season_pos,
    avg(lost) OVER stpx AS lost_ratio_season_pos,
    avg(over25) OVER stx AS over25_ratio_season_pos,
    avg(under25) OVER stx AS under25_ratio_season_pos
  FROM r
  WINDOW
    st AS (PARTITION BY season, team_id ORDER BY epoch, match_id),
    st5 AS (PARTITION BY season, team_id ORDER BY epoch, match_id
            ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING),
    stx AS (PARTITION BY season, team_id ORDER BY epoch, match_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
    tx AS (PARTITION BY team_id ORDER BY epoch, match_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
    stp AS (PARTITION BY season, team_id, home_away ORDER BY epoch, match_id),
    tpx AS (PARTITION BY team_id, home_away ORDER BY epoch, match_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
    stpx AS (PARTITION BY season, team_id, home_away ORDER BY epoch, match_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
form AS (
  SELECT *, goal_scored1 + goal_conceded1 AS total_goals1,
    goal_scored5 + goal_conceded5 AS total_goals5
  FROM w),
wide AS (
  SELECT h.match_id,
    h.point1 AS point1_home, a.point1 AS point1_away,
    h.goal_scored1 AS goal_scored1_home, a.goal_scored1 AS goal_scored1_away,
    h.goal_conceded1 AS goal_conceded1_home, a.goal_conceded1 AS goal_conceded1_away,
    h.total_goals1 AS total_goals1_home, a.total_goals1 AS total_goals1_away,
    h.point5 AS point5_home, a.point5 AS point5_away,
    h.goal_scored5 AS goal_scored5_home, a.goal_scored5 AS goal_scored5_away,
    h.goal_conceded5 AS goal_conceded5_home, a.goal_conceded5 AS goal_conceded5_away,
    h.clean_sheet5 AS clean_sheet5_home, a.clean_sheet5 AS clean_sheet5_away,
    h.over25_ratio5 AS over25_ratio5_home, a.over25_ratio5 AS over25_ratio5_away,
    h.under25_ratio5 AS under25_ratio5_home, a.under25_ratio5 AS under25_ratio5_away,
    h.total_goals5 AS total_goals5_home, a.total_goals5 AS total_goals5_away,
    h.performance_season AS performance_season_home, a.performance_season AS performance_season_away,
    h.draw_ratio AS draw_ratio_home, a.draw_ratio AS draw_ratio_away,
    h.win_ratio AS win_ratio_home, a.win_ratio AS win_ratio_away,
    h.lost_ratio AS lost_ratio_home, a.lost_ratio AS lost_ratio_away,
    h.over25_ratio AS over25_ratio_home, a.over25_ratio AS over25_ratio_away,
    h.under25_ratio AS under25_ratio_home, a.under25_ratio AS under25_ratio_away,
    h.draw_ratio_season AS draw_ratio_season_home, a.draw_ratio_season AS draw_ratio_season_away,
    h.win_ratio_season AS win_ratio_season_home, a.win_ratio_season AS win_ratio_season_away,
    h.lost_ratio_season AS lost_ratio_season_home, a.lost_ratio_season AS lost_ratio_season_away,
    h.over25_ratio_season AS over25_ratio_season_home, a.over25_ratio_season AS over25_ratio_season_away,
    h.under25_ratio_season AS under25_ratio_season_home, a.under25_ratio_season AS under25_ratio_season_away,
    h.point1_pos AS point1_pos_home, a.point1_pos AS point1_pos_away,
    h.goal_scored1_pos AS goal_scored1_pos_home, a.goal_scored1_pos AS goal_scored1_pos_away,
    h.goal_conceded1_pos AS goal_conceded1_pos_home, a.goal_conceded1_pos AS goal_conceded1_pos_away,
    h.draw_ratio_pos AS draw_ratio_pos_home, a.draw_ratio_pos AS draw_ratio_pos_away,
    h.win_ratio_pos AS win_ratio_pos_home, a.win_ratio_pos AS win_ratio_pos_away,
    h.lost_ratio_pos AS lost_ratio_pos_home, a.lost_ratio_pos AS lost_ratio_pos_away,
    h.draw_ratio_season_pos AS draw_ratio_season_pos_home, a.draw_ratio_season_pos AS draw_ratio_season_pos_away,
    h.win_ratio_season_pos AS win_ratio_season_pos_home, a.win_ratio_season_pos AS win_ratio_season_pos_away,
    h.lost_ratio_season_pos AS lost_ratio_season_pos_home, a.lost_ratio_season_pos AS lost_ratio_season_pos_away,
    h.over25_ratio_season_pos AS over25_ratio_season_pos_home, a.over25_ratio_season_pos AS over25_ratio_season_pos_away,
    h.under25_ratio_season_pos AS under25_ratio_season_pos_home, a.under25_ratio_season_pos AS under25_ratio_season_pos_away,
    h.point5 - a.point5 AS point5_diff, h.point1 - a.point1 AS point1_diff,
    h.performance_season - a.performance_season AS performance_season_diff,
    (h.total_goals5 + a.total_goals5) / 2 AS exp_goal5,
    (h.total_goals1 + a.total_goals1) / 2 AS exp_goal1
  FROM (SELECT * FROM form WHERE home_away = 'Home') h
  JOIN (SELECT * FROM form WHERE home_away = 'Away') a USING (match_id)),
complete AS (SELECT * FROM wide WHERE point1_home IS NOT NULL AND point1_away IS NOT NULL AND goal_scored1_home IS NOT NULL AND goal_scored1_away IS NOT NULL AND goal_conceded1_home IS NOT NULL AND goal_conceded1_away IS NOT NULL AND total_goals1_home IS NOT NULL AND total_goals1_away IS NOT NULL AND point5_home IS NOT NULL AND point5_away IS NOT NULL AND goal_scored5_home IS NOT NULL AND goal_scored5_away IS NOT NULL AND goal_conceded5_home IS NOT NULL AND goal_conceded5_away IS NOT NULL AND clean_sheet5_home IS NOT NULL AND clean_sheet5_away IS NOT NULL AND over25_ratio5_home IS NOT NULL AND over25_ratio5_away IS NOT NULL AND under25_ratio5_home IS NOT NULL AND under25_ratio5_away IS NOT NULL AND total_goals5_home IS NOT NULL AND total_goals5_away IS NOT NULL AND performance_season_home IS NOT NULL AND performance_season_away IS NOT NULL AND draw_ratio_home IS NOT NULL AND draw_ratio_away IS NOT NULL AND win_ratio_home IS NOT NULL AND win_ratio_away IS NOT NULL AND lost_ratio_home IS NOT NULL AND lost_ratio_away IS NOT NULL AND over25_ratio_home IS NOT NULL AND over25_ratio_away IS NOT NULL AND under25_ratio_home IS NOT NULL AND under25_ratio_away IS NOT NULL AND draw_ratio_season_home IS NOT NULL AND draw_ratio_season_away IS NOT NULL AND win_ratio_season_home IS NOT NULL AND win_ratio_season_away IS NOT NULL AND lost_ratio_season_home IS NOT NULL AND lost_ratio_season_away IS NOT NULL AND over25_ratio_season_home IS NOT NULL AND over25_ratio_season_away IS NOT NULL AND under25_ratio_season_home IS NOT NULL AND under25_ratio_season_away IS NOT NULL AND point1_pos_home IS NOT NULL AND point1_pos_away IS NOT NULL AND goal_scored1_pos_home IS NOT NULL AND goal_scored1_pos_away IS NOT NULL AND goal_conceded1_pos_home IS NOT NULL AND goal_conceded1_pos_away IS NOT NULL AND draw_ratio_pos_home IS NOT NULL AND draw_ratio_pos_away IS NOT NULL AND win_ratio_pos_home IS NOT NULL AND win_ratio_pos_away IS NOT NULL AND lost_ratio_pos_home IS NOT NULL AND lost_ratio_pos_away IS NOT NULL AND draw_ratio_season_pos_home IS NOT NULL AND draw_ratio_season_pos_away IS NOT NULL AND win_ratio_season_pos_home IS NOT NULL AND win_ratio_season_pos_away IS NOT NULL AND lost_ratio_season_pos_home IS NOT NULL AND lost_ratio_season_pos_away IS NOT NULL AND over25_ratio_season_pos_home IS NOT NULL AND over25_ratio_season_pos_away IS NOT NULL AND under25_ratio_season_pos_home IS NOT NULL AND under25_ratio_season_pos_away IS NOT NULL AND point5_diff IS NOT NULL AND point1_diff IS NOT NULL AND performance_season_diff IS NOT NULL AND exp_goal5 IS NOT NULL AND exp_goal1 IS NOT NULL),
form_long AS (
  SELECT match_id, feature, CAST(value AS DOUBLE) AS value FROM complete
  UNPIVOT (value FOR feature IN (point1_home, point1_away, goal_scored1_home, goal_scored1_away, goal_conceded1_home, goal_conceded1_away, total_goals1_home, total_goals1_away, point5_home, point5_away, goal_scored5_home, goal_scored5_away, goal_conceded5_home, goal_conceded5_away, clean_sheet5_home, clean_sheet5_away, over25_ratio5_home, over25_ratio5_away, under25_ratio5_home, under25_ratio5_away, total_goals5_home, total_goals5_away, performance_season_home, performance_season_away, draw_ratio_home, draw_ratio_away, win_ratio_home, win_ratio_away, lost_ratio_home, lost_ratio_away, over25_ratio_home, over25_ratio_away, under25_ratio_home, under25_ratio_away, draw_ratio_season_home, draw_ratio_season_away, win_ratio_season_home, win_ratio_season_away, lost_ratio_season_home, lost_ratio_season_away, over25_ratio_season_home, over25_ratio_season_away, under25_ratio_season_home, under25_ratio_season_away, point1_pos_home, point1_pos_away, goal_scored1_pos_home, goal_scored1_pos_away, goal_conceded1_pos_home, goal_conceded1_pos_away, draw_ratio_pos_home, draw_ratio_pos_away, win_ratio_pos_home, win_ratio_pos_away, lost_ratio_pos_home, lost_ratio_pos_away, draw_ratio_season_pos_home, draw_ratio_season_pos_away, win_ratio_season_pos_home, win_ratio_season_pos_away, lost_ratio_season_pos_home, lost_ratio_season_pos_away, over25_ratio_season_pos_home, over25_ratio_season_pos_away, under25_ratio_season_pos_home, under25_ratio_season_pos_away, point5_diff, point1_diff, performance_season_diff, exp_goal5, exp_goal1))),
labels AS (
  SELECT DISTINCT match_id,
    match_hometeam_score + match_awayteam_score AS total_score,
    CASE WHEN match_hometeam_score + match_awayteam_score >= 3 THEN 'over' ELSE 'under' END AS over_under,
    CASE WHEN match_hometeam_score > match_awayteam_score THEN 1
         WHEN match_hometeam_score = match_awayteam_score THEN 0 ELSE 2 END AS result
  FROM fixtures
  WHERE match_hometeam_score IS NOT NULL AND match_awayteam_score IS NOT NULL),
mids AS (
  SELECT match_id FROM labels
  WHERE match_id IN (SELECT match_id FROM complete)
    AND match_id IN (SELECT match_id FROM filled)),
vals AS (
  SELECT match_id, odd_bookmakers || '_' || variable || '_' || stat AS feature, value FROM filled
  UNION ALL
  SELECT match_id, feature, value FROM form_long),
matrix AS (
  SELECT v.match_id, v.feature, v.value, l.result, l.total_score, l.over_under
  FROM vals v JOIN labels l USING (match_id)
  WHERE v.match_id IN (SELECT match_id FROM mids)),
mfx AS (
  SELECT DISTINCT match_id, result, total_score, over_under FROM matrix)
, ordered AS (
  SELECT m.match_id, k.epoch,
    row_number() OVER (ORDER BY k.epoch, m.match_id) - 1 AS pos,
    count(*) OVER () AS n
  FROM mfx m JOIN (SELECT DISTINCT match_id, epoch FROM fixtures) k USING (match_id))
SELECT match_id, make_timestamp(epoch * 1000000) AS ts,
  CASE WHEN pos >= n - round(n / 5.0) THEN 'test' ELSE 'train' END AS split
FROM ordered
