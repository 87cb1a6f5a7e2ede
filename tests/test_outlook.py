"""Final league tables against exact chances, and the market timeline's laws."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchlake.operators.outlook import season_outlook
from matchlake.operators.ratings import poisson_result
from matchlake.plans import study

FIXTURE = ("match_id long, epoch long, league_id long, match_status string, match_hometeam_id long, "
           "match_awayteam_id long, match_hometeam_score int, match_awayteam_score int")
DAY = 86_400
AUTUMN = 1_570_000_000


def chances(rows) -> dict:
    return {(r["league_id"], r["team_id"], r["position"]): r["probability"] for r in rows}


def test_one_fixture_left_gives_exact_chances(spark):
    # made-up league of two: level on points and goals before the last fixture
    rows = [(1, AUTUMN, 5, "Finished", 10, 20, 2, 1), (2, AUTUMN + DAY, 5, "Finished", 20, 10, 2, 1),
            (3, AUTUMN + 9 * DAY, 5, None, 10, 20, None, None), (3, AUTUMN + 9 * DAY, 5, None, 10, 20, None, None),
            (4, AUTUMN + 9 * DAY, 5, "Cancelled", 20, 10, None, None),
            # an earlier season doesn't count, and a league without a goal is left out
            (5, AUTUMN - 400 * DAY, 5, "Finished", 10, 30, 9, 0), (6, AUTUMN, 6, "Finished", 1, 2, 0, 0)]
    got = chances(season_outlook(spark.createDataFrame(rows, FIXTURE)).collect())
    # both teams are average: the home side expects 2 goals, the away side 1
    home, draw, away = spark.range(1).select(poisson_result(F.lit(2.0), F.lit(1.0)).alias("p")).select("p.*").first()
    assert set(got) == {(5, t, p) for t in (10, 20) for p in (1, 2)}
    assert got[5, 10, 1] == pytest.approx(home + draw, abs=0.02)
    assert got[5, 20, 1] == pytest.approx(away + draw, abs=0.02)


def test_finished_season_is_certain_and_level_teams_share(spark):
    rows = [(1, AUTUMN, 5, "Finished", 1, 2, 1, 1), (2, AUTUMN, 5, "Finished", 3, 4, 2, 0),
            (3, AUTUMN, 5, "Cancelled", 5, 1, None, None)]
    got = chances(season_outlook(spark.createDataFrame(rows, FIXTURE)).collect())
    assert {k[1:] for k, p in got.items() if p == 1} == {(3, 1), (1, 2), (2, 2), (5, 4), (4, 5)}
    assert all(p in (0, 1) for p in got.values())


def test_outlook_of_given_leagues_sums_to_one(spark, sf001):
    first, again = (study.season_outlook(spark, sf001).toPandas() for _ in range(2))
    assert np.allclose(first.groupby(["league_id", "team_id"])["probability"].sum(), 1)
    order = ["league_id", "team_id", "position"]
    assert first.sort_values(order)["probability"].tolist() == again.sort_values(order)["probability"].tolist()


def test_more_sources_as_kick_off_comes_near(spark, sf001):
    found = study.market_timeline(spark, sf001).toPandas().sort_values(["match_id", "lead_days"])
    assert (found.groupby("match_id")["n_sources"].diff().dropna() <= 0).all()
    assert np.allclose(found[["p_home", "p_draw", "p_away"]].sum(axis=1), 1)
