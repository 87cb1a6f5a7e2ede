"""Result labels and per-team flags as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOME_WIN, DRAW, AWAY_WIN = 1, 0, 2


def total_score(home: Column, away: Column) -> Column:
    return (home + away).cast("int")


def result(home: Column, away: Column) -> Column:
    """1 home win, 0 draw, 2 away win; null when a score is missing."""
    return (F.when(home > away, F.lit(HOME_WIN))
            .when(home == away, F.lit(DRAW))
            .when(home < away, F.lit(AWAY_WIN))).cast("int")


def over_under(total: Column) -> Column:
    return F.when(total >= 3, F.lit("over")).when(total < 3, F.lit("under"))


def point(scored: Column, conceded: Column) -> Column:
    """League points of a side: 3 win, 1 draw, 0 loss, null when unplayed."""
    return (F.when(scored > conceded, F.lit(3))
            .when(scored == conceded, F.lit(1))
            .when(scored < conceded, F.lit(0))).cast("int")


def flag(cond: Column) -> Column:
    """1 when the condition holds, else 0 (also when it is null)."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))
