"""Fixture-level operators: de-duplication, period and league filters, labels
and the kick-off calendar."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.functions import labels as L
from matchlake.functions.calendar import calendar_columns, to_ts, utc_epoch

SCORES = ["match_hometeam_score", "match_awayteam_score"]


def distinct_fixtures(fixtures: DataFrame) -> DataFrame:
    """One row per match_id. Rows sharing a match_id are copies, so any one of
    them stands for the fixture; the aggregate combines map-side."""
    return fixtures.dropDuplicates(["match_id"])


def open_range(epoch: Column, start: str, end: str) -> Column:
    return (epoch > F.lit(utc_epoch(start))) & (epoch < F.lit(utc_epoch(end)))


def closed_range(epoch: Column, start: str, end: str) -> Column:
    return (epoch >= F.lit(utc_epoch(start))) & (epoch <= F.lit(utc_epoch(end)))


def is_played(df: DataFrame) -> Column:
    return (F.col("match_status").isNotNull() & F.col("match_hometeam_score").isNotNull()
            & F.col("match_awayteam_score").isNotNull())


def filter_open_range(fixtures: DataFrame, start: str, end: str, league: int) -> DataFrame:
    """Fixtures of ``league`` with start < kick-off < end, rows as stored."""
    return fixtures.where(open_range(F.col("epoch"), start, end)
                          & (F.col("league_id") == league))


def filter_played(fixtures: DataFrame) -> DataFrame:
    """Fixtures with a status and both scores, rows as stored."""
    return fixtures.where(is_played(fixtures))


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Rows with no null in any column."""
    return df.na.drop("any")


def played_league_ids(fixtures: DataFrame, start: str, end: str, league: int) -> DataFrame:
    """match_id of played fixtures of ``league`` strictly inside (start, end)."""
    return (filter_played(filter_open_range(fixtures, start, end, league))
            .select("match_id").distinct())


def test_period(fixtures: DataFrame, start: str, end: str, league: int) -> DataFrame:
    """Distinct fixtures of ``league`` whose kick-off lies in [start, end];
    played or not. Columns match_id, ts."""
    return (distinct_fixtures(
        fixtures.where(closed_range(F.col("epoch"), start, end)
                       & (F.col("league_id") == league))
        .select("match_id", "epoch"))
        .select("match_id", to_ts(F.col("epoch")).alias("ts")))


def outside_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``df`` whose match_id is not in ``ids`` (anti join)."""
    return df.join(ids.select("match_id"), "match_id", "left_anti")


def inside_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``df`` whose match_id is in ``ids`` (semi join; duplicate ids
    in ``ids`` never duplicate rows)."""
    return df.join(ids.select("match_id"), "match_id", "left_semi")


def match_labels(fixtures: DataFrame) -> DataFrame:
    """Total goals, over/under 2.5 and home/draw/away result per fixture."""
    fx = distinct_fixtures(fixtures.select("match_id", *SCORES))
    h, a = F.col("match_hometeam_score"), F.col("match_awayteam_score")
    tot = L.total_score(h, a)
    return fx.select(
        "match_id",
        tot.alias("total_score"),
        L.over_under(tot).alias("over_under"),
        L.result(h, a).alias("result"),
        (tot > F.lit(2.5)).alias("over25"),
    )


def label_recode(labels: DataFrame) -> DataFrame:
    """One-hot result and the ordered class (home 0, draw 1, away 2)."""
    r = F.col("result")
    return labels.where(r.isNotNull()).select(
        "match_id", "result",
        L.flag(r == L.HOME_WIN).alias("is_home"),
        L.flag(r == L.DRAW).alias("is_draw"),
        L.flag(r == L.AWAY_WIN).alias("is_away"),
        F.when(r == L.HOME_WIN, 0).when(r == L.DRAW, 1).otherwise(2).cast("int")
        .alias("ordinal"),
    )


def calendar_features(fixtures: DataFrame) -> DataFrame:
    """Kick-off timestamp, season, ISO year and week and long-weekend flag."""
    fx = distinct_fixtures(fixtures.select("match_id", "epoch"))
    cal = calendar_columns(F.col("epoch"))
    return fx.select("match_id", *[c.alias(n) for n, c in cal.items()])
