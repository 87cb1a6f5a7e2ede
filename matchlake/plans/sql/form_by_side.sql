WITH f AS (SELECT DISTINCT * FROM fixtures),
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
  FROM w)
SELECT match_id, home_away, point1_pos, goal_scored1_pos, goal_conceded1_pos, draw_ratio_pos, win_ratio_pos, lost_ratio_pos, draw_ratio_season_pos, win_ratio_season_pos, lost_ratio_season_pos, over25_ratio_season_pos, under25_ratio_season_pos FROM form
