"""The league table before every kick-off."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlake.functions import labels as L
from matchlake.operators.fixtures import distinct_fixtures
from matchlake.operators.form import team_match_union

SEASON = ["league_id", "season"]
RECORD = ["played", "points", "goal_diff", "goals_for"]


def league_position(fixtures: DataFrame) -> DataFrame:
    """Per team and fixture the team's record and position in its league and season,
    counting only fixtures with both scores and an earlier kick-off.

    The table is laid out for every kick-off time of a season, one row per team: that is
    what a league publishes, and it grows with the fixtures, since a season has few teams.
    Every team with any fixture in the season is in it. ``position`` is 1 plus the number
    of teams with more points, then a greater goal difference, then more goals."""
    teams = team_match_union(fixtures).join(distinct_fixtures(fixtures).select("match_id", "league_id"), "match_id")
    won, lost = F.col("scored"), F.col("conceded")
    changes = (teams.where(won.isNotNull() & lost.isNotNull()).groupBy(*SEASON, "team_id", "epoch")
               .agg(F.count("*").alias("played"), F.sum(L.point(won, lost)).alias("points"),
                    F.sum(won - lost).alias("goal_diff"), F.sum(won).alias("goals_for")))
    before = Window.partitionBy(*SEASON, "team_id").orderBy("epoch").rowsBetween(Window.unboundedPreceding, -1)
    ahead = Window.partitionBy(*SEASON, "epoch").orderBy(F.desc("points"), F.desc("goal_diff"), F.desc("goals_for"))
    table = (teams.select(*SEASON, "epoch").distinct().join(teams.select(*SEASON, "team_id").distinct(), SEASON)
             .join(changes, [*SEASON, "team_id", "epoch"], "left")
             .select(*SEASON, "team_id", "epoch", *[
                 F.coalesce(F.sum(c).over(before), F.lit(0)).cast("long").alias(c) for c in RECORD])
             .withColumn("position", F.rank().over(ahead)))
    return (teams.select("match_id", "home_away", *SEASON, "team_id", "epoch").join(table, [*SEASON, "team_id", "epoch"])
            .select("match_id", "home_away", "team_id", *RECORD, "position"))
