"""Leak-free team form from the fixtures table.

Each fixture becomes two team rows (home and away). Form features are window
aggregates over a team's earlier rows, ordered by kick-off then match_id, whose
frame always ends one row before the current row, so a fixture never sees its
own result. All 33 features come from one spec table; the four partitionings
used (team; season and team; team and side; season, team and side) all contain
team_id, so the rows are hash-partitioned by team once and every window runs on
that single exchange.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake.functions import labels as L
from matchlake.functions.calendar import season, to_ts, utc_date
from matchlake.operators.fixtures import distinct_fixtures

TEAM = ("team_id",)
SEASON_TEAM = ("season", "team_id")
TEAM_SIDE = ("team_id", "home_away")
SEASON_TEAM_SIDE = ("season", "team_id", "home_away")

PREVIOUS = "previous"      # the immediately preceding row
LAST5 = "last5"            # up to five preceding rows, nulls skipped
EXPANDING = "expanding"    # all preceding rows, nulls skipped


@dataclass(frozen=True)
class FormFeature:
    name: str
    source: str            # input column, or '' for a sum of two features
    partition: tuple
    frame: str
    group: str             # which family of features it belongs to
    parts: tuple = ()      # for sums: the two features added


FORM_SPEC: list[FormFeature] = [
    FormFeature("point1", "point", SEASON_TEAM, PREVIOUS, "last1"),
    FormFeature("goal_scored1", "scored", SEASON_TEAM, PREVIOUS, "last1"),
    FormFeature("goal_conceded1", "conceded", SEASON_TEAM, PREVIOUS, "last1"),
    FormFeature("total_goals1", "", (), "", "last1", ("goal_scored1", "goal_conceded1")),
    FormFeature("point5", "point", SEASON_TEAM, LAST5, "last5"),
    FormFeature("goal_scored5", "scored", SEASON_TEAM, LAST5, "last5"),
    FormFeature("goal_conceded5", "conceded", SEASON_TEAM, LAST5, "last5"),
    FormFeature("clean_sheet5", "clean_sheet", SEASON_TEAM, LAST5, "last5"),
    FormFeature("over25_ratio5", "over25", SEASON_TEAM, LAST5, "last5"),
    FormFeature("under25_ratio5", "under25", SEASON_TEAM, LAST5, "last5"),
    FormFeature("total_goals5", "", (), "", "last5", ("goal_scored5", "goal_conceded5")),
    FormFeature("performance_season", "point", SEASON_TEAM, EXPANDING, "expanding"),
    FormFeature("draw_ratio", "draw", TEAM, EXPANDING, "expanding"),
    FormFeature("win_ratio", "won", TEAM, EXPANDING, "expanding"),
    FormFeature("lost_ratio", "lost", TEAM, EXPANDING, "expanding"),
    FormFeature("over25_ratio", "over25", SEASON_TEAM, EXPANDING, "expanding"),
    FormFeature("under25_ratio", "under25", SEASON_TEAM, EXPANDING, "expanding"),
    FormFeature("draw_ratio_season", "draw", SEASON_TEAM, EXPANDING, "expanding"),
    FormFeature("win_ratio_season", "won", SEASON_TEAM, EXPANDING, "expanding"),
    FormFeature("lost_ratio_season", "lost", SEASON_TEAM, EXPANDING, "expanding"),
    FormFeature("over25_ratio_season", "over25", SEASON_TEAM, EXPANDING, "expanding"),
    FormFeature("under25_ratio_season", "under25", SEASON_TEAM, EXPANDING, "expanding"),
    FormFeature("point1_pos", "point", SEASON_TEAM_SIDE, PREVIOUS, "by_side"),
    FormFeature("goal_scored1_pos", "scored", SEASON_TEAM_SIDE, PREVIOUS, "by_side"),
    FormFeature("goal_conceded1_pos", "conceded", SEASON_TEAM_SIDE, PREVIOUS, "by_side"),
    FormFeature("draw_ratio_pos", "draw", TEAM_SIDE, EXPANDING, "by_side"),
    FormFeature("win_ratio_pos", "won", TEAM_SIDE, EXPANDING, "by_side"),
    FormFeature("lost_ratio_pos", "lost", TEAM_SIDE, EXPANDING, "by_side"),
    FormFeature("draw_ratio_season_pos", "draw", SEASON_TEAM_SIDE, EXPANDING, "by_side"),
    FormFeature("win_ratio_season_pos", "won", SEASON_TEAM_SIDE, EXPANDING, "by_side"),
    FormFeature("lost_ratio_season_pos", "lost", SEASON_TEAM_SIDE, EXPANDING, "by_side"),
    FormFeature("over25_ratio_season_pos", "over25", SEASON_TEAM, EXPANDING, "by_side"),
    FormFeature("under25_ratio_season_pos", "under25", SEASON_TEAM, EXPANDING, "by_side"),
]
FORM_NAMES = [f.name for f in FORM_SPEC]
SIDES = ("home", "away")

# Match-level features derived from both sides: (name, expression kind, feature).
DIFF_SPEC = [
    ("point5_diff", "diff", "point5"),
    ("point1_diff", "diff", "point1"),
    ("performance_season_diff", "diff", "performance_season"),
    ("exp_goal5", "half_sum", "total_goals5"),
    ("exp_goal1", "half_sum", "total_goals1"),
]
DIFF_NAMES = [d[0] for d in DIFF_SPEC]
MATCH_FORM_NAMES = [f"{n}_{s}" for n in FORM_NAMES for s in SIDES] + DIFF_NAMES


def names_of(group: str) -> list[str]:
    return [f.name for f in FORM_SPEC if f.group == group]


def team_match_union(fixtures: DataFrame) -> DataFrame:
    """Two rows per distinct fixture, one per side, seen from that team."""
    fx = distinct_fixtures(fixtures)
    d = utc_date(F.col("epoch"))

    def side(tag, team, name, scored, conceded):
        return F.struct(
            F.lit(tag).alias("home_away"), F.col(team).alias("team_id"),
            F.col(name).alias("team_name"), F.col(scored).alias("scored"),
            F.col(conceded).alias("conceded"))

    return fx.select(
        "match_id", "epoch", season(d).alias("season"), to_ts(F.col("epoch")).alias("ts"),
        F.inline(F.array(
            side("Home", "match_hometeam_id", "match_hometeam_name",
                 "match_hometeam_score", "match_awayteam_score"),
            side("Away", "match_awayteam_id", "match_awayteam_name",
                 "match_awayteam_score", "match_hometeam_score"))),
    ).select("match_id", "home_away", "team_id", "team_name", "season", "ts",
             "scored", "conceded", "epoch")


def with_flags(teams: DataFrame) -> DataFrame:
    """Points and 0/1 result flags; points stay null for unplayed rows while
    the flags read 0."""
    s, c = F.col("scored"), F.col("conceded")
    pt = L.point(s, c)
    return teams.withColumns({
        "point": pt,
        "won": L.flag(pt == 3),
        "draw": L.flag(pt == 1),
        "lost": L.flag(pt == 0),
        "clean_sheet": L.flag(c == 0),
        "has_scored": L.flag(s > 0),
        "over25": L.flag(s + c > 2),
        "under25": L.flag(s + c < 3),
    })


FLAG_COLUMNS = ["point", "won", "draw", "lost", "clean_sheet", "has_scored", "over25", "under25"]


def team_match_flags(fixtures: DataFrame) -> DataFrame:
    return with_flags(team_match_union(fixtures)).select(
        "match_id", "home_away", "team_id", *FLAG_COLUMNS)


def _window_value(f: FormFeature) -> Column:
    w = Window.partitionBy(*f.partition).orderBy("epoch", "match_id")
    x = F.col(f.source).cast("double")
    if f.frame == PREVIOUS:
        return F.lag(x, 1).over(w)
    if f.frame == LAST5:
        return F.avg(x).over(w.rowsBetween(-5, -1))
    return F.avg(x).over(w.rowsBetween(Window.unboundedPreceding, -1))


def form_rows(fixtures: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Team rows with the requested form features (default all 33) as columns.

    The rows are hash-partitioned by team_id once; every window partitioning
    contains team_id, so no further exchange is needed."""
    wanted = set(names or FORM_NAMES)
    needed = set(wanted)
    for f in FORM_SPEC:
        if f.name in wanted and f.parts:
            needed.update(f.parts)
    teams = with_flags(team_match_union(fixtures)).repartition("team_id")
    cols = {f.name: _window_value(f) for f in FORM_SPEC if f.name in needed and not f.parts}
    rows = teams.withColumns(cols)
    sums = {f.name: F.col(f.parts[0]) + F.col(f.parts[1])
            for f in FORM_SPEC if f.name in needed and f.parts}
    rows = rows.withColumns(sums)
    ordered = [n for n in FORM_NAMES if n in wanted]
    return rows.select("match_id", "home_away", "team_id", *ordered)


def form_group(fixtures: DataFrame, group: str) -> DataFrame:
    """One family of form features (last1, last5, expanding, by_side) per team row."""
    names = names_of(group)
    return form_rows(fixtures, names).select("match_id", "home_away", *names)


def form_features_long(fixtures: DataFrame) -> DataFrame:
    """All 33 features as (match_id, home_away, team_id, feature, value) rows."""
    rows = form_rows(fixtures)
    return rows.select(
        "match_id", "home_away", "team_id",
        F.inline(F.array(*[F.struct(F.lit(n).alias("feature"), F.col(n).alias("value"))
                           for n in FORM_NAMES])))


def form_by_match(fixtures: DataFrame) -> DataFrame:
    """One row per fixture with every feature of both sides (``{name}_home``,
    ``{name}_away``) and the five match-level features. One exchange on
    match_id with map-side partial aggregation."""
    rows = form_rows(fixtures)
    home = F.col("home_away") == "Home"
    aggs = []
    for n in FORM_NAMES:
        aggs.append(F.max(F.when(home, F.col(n))).alias(f"{n}_home"))
        aggs.append(F.max(F.when(~home, F.col(n))).alias(f"{n}_away"))
    wide = rows.groupBy("match_id").agg(*aggs)
    derived = {}
    for name, kind, feat in DIFF_SPEC:
        h, a = F.col(f"{feat}_home"), F.col(f"{feat}_away")
        derived[name] = (h - a) if kind == "diff" else (h + a) / F.lit(2.0)
    return wide.withColumns(derived)


def home_away_join(fixtures: DataFrame) -> DataFrame:
    """(match_id, feature, value_home, value_away) for the 33 features."""
    wide = form_by_match(fixtures)
    return wide.select("match_id", F.inline(F.array(*[
        F.struct(F.lit(n).alias("feature"), F.col(f"{n}_home").alias("value_home"),
                 F.col(f"{n}_away").alias("value_away")) for n in FORM_NAMES])))


def complete_form(fixtures: DataFrame) -> DataFrame:
    """Fixtures whose 66 side values and five match-level features are all
    present, with all 71 columns."""
    wide = form_by_match(fixtures)
    return wide.na.drop("any", subset=MATCH_FORM_NAMES)


def form_diffs(fixtures: DataFrame) -> DataFrame:
    return complete_form(fixtures).select("match_id", *DIFF_NAMES)


def form_long(complete: DataFrame) -> DataFrame:
    """The 71 match-level form features of complete fixtures as
    (match_id, feature, value) rows."""
    return complete.select("match_id", F.inline(F.array(*[
        F.struct(F.lit(n).alias("feature"), F.col(n).cast("double").alias("value"))
        for n in MATCH_FORM_NAMES])))
