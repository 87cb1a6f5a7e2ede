"""Forecasts of a season's final league table."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlake.functions import calendar
from matchlake.operators.fixtures import distinct_fixtures

#: Seasons played out per league. A chance is then off by 0.005 on average at most.
SEASONS = 10_000
#: Numbers held at the same time while seasons are played out.
MOST_NUMBERS = 4_000_000
POSITION = "league_id long, season int, team_id long, position int, probability double"


def records(home: np.ndarray, away: np.ndarray, sides: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """One number per season and team that orders teams as the league table does: by
    points, then goal difference, then goals. ``home`` and ``away`` hold goals by season
    and fixture, ``sides`` mark every fixture's teams."""
    at_home, on_road = sides
    level = (home == away).astype(float)
    points = (3 * (home > away) + level) @ at_home + (3 * (home < away) + level) @ on_road
    scored, conceded = home @ at_home + away @ on_road, away @ at_home + home @ on_road
    return np.stack([points, scored - conceded, scored])


def final_positions(season: pd.DataFrame, seed: int, seasons: int = SEASONS) -> tuple[np.ndarray, np.ndarray]:
    """The teams of one league's season and their chance of every position.

    ``season`` has one row per fixture: ``home``, ``away`` (team ids), ``home_goals``,
    ``away_goals`` (missing when not played) and ``open`` for fixtures still to come. Goals
    to come are independent Poisson counts, from the league's means and both teams' means
    of goals scored and conceded. Teams that are level share the better position."""
    teams = np.unique(season[["home", "away"]])
    sides = tuple((season[c].to_numpy()[:, None] == teams).astype(float) for c in ("home", "away"))
    played, coming = season["home_goals"].notna().to_numpy(), season["open"].to_numpy(bool)
    goals = season.loc[played, ["home_goals", "away_goals"]].to_numpy(float).T
    past, to_come = [tuple(s[rows] for s in sides) for rows in (played, coming)]
    now = records(goals[:1], goals[1:], past)
    n = past[0].sum(axis=0) + past[1].sum(axis=0)
    usual = goals.mean()

    def rate(total: np.ndarray) -> np.ndarray:
        return np.where(n > 0, total / np.maximum(n, 1) / usual, 1.0)

    attack, defence = rate(now[2, 0]), rate(now[2, 0] - now[1, 0])
    expected = [goals[i].mean() * (to_come[i] @ attack) * (to_come[1 - i] @ defence) for i in (0, 1)]
    rng, found = np.random.default_rng(seed), np.zeros((len(teams), len(teams)))
    left = seasons if coming.any() else 1
    total, block = left, max(MOST_NUMBERS // (len(teams) ** 2 + int(coming.sum()) + 1), 1)
    while left:
        size = min(block, left)
        home, away = (rng.poisson(e, (size, len(e))).astype(float) for e in expected)
        points, difference, scored = now + records(home, away, to_come)
        # goals stay far below 2^20
        order = (points * 2.0**21 + difference) * 2.0**20 + scored
        place = (order[:, None, :] > order[:, :, None]).sum(axis=2)
        np.add.at(found, (np.broadcast_to(np.arange(len(teams)), place.shape), place), 1)
        left -= size
    return teams, found / total


def season_outlook(fixtures: DataFrame, seasons: int = SEASONS) -> DataFrame:
    """Each team's chance of every final position in its league's latest season.

    Fixtures without both scores are still to be played, unless cancelled. Leagues without
    a goal in the season are left out. Each league is one group: a season has some hundred
    fixtures, however many leagues there are. Seeds come from the league's id, so a
    repeated run gives the same chances."""
    home, away = F.col("match_hometeam_score"), F.col("match_awayteam_score")
    played = home.isNotNull() & away.isNotNull()
    latest = F.max("season").over(Window.partitionBy("league_id"))
    season = (distinct_fixtures(fixtures).withColumn("season", calendar.season(calendar.utc_date(F.col("epoch"))))
              .withColumn("latest", latest).where("season = latest")
              .select("league_id", "season", "match_id", F.col("match_hometeam_id").alias("home"),
                      F.col("match_awayteam_id").alias("away"), F.when(played, home).alias("home_goals"),
                      F.when(played, away).alias("away_goals"),
                      (~played & ~F.col("match_status").eqNullSafe("Cancelled")).alias("open")))

    def positions(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        if not rows[["home_goals", "away_goals"]].sum().sum():
            return pd.DataFrame(columns=[c.split()[0] for c in POSITION.split(", ")])
        league, year = map(int, key)
        teams, chance = final_positions(rows.sort_values("match_id"), abs(league), seasons)
        n = len(teams)
        return pd.DataFrame({"league_id": league, "season": year, "team_id": np.repeat(teams, n),
                             "position": np.tile(np.arange(1, n + 1), n), "probability": chance.ravel()})

    return season.groupBy("league_id", "season").applyInPandas(positions, POSITION)
