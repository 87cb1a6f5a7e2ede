"""Poisson forecasts and permutation importance against plain Python."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from matchlake.functions.scoring import rps
from matchlake.models.importance import permutation_importance
from matchlake.operators import ratings
from matchlake.plans import study
from matchlake.sources import read_fixtures

P = ["p_home", "p_draw", "p_away"]


def test_poisson_result_sums_over_all_scores(spark):
    pairs = [(0.01, 0.02), (1.3, 1.1), (4.0, 0.3), (0.2, 9.5), (60.0, 55.0)]
    got = spark.createDataFrame(pairs, "a double, b double").select(
        "a", "b", ratings.poisson_result(F.col("a"), F.col("b")).alias("p")).select("a", "b", "p.*").collect()
    for a, b, *found in got:
        mass = [np.exp([k * math.log(m) - m - math.lgamma(k + 1) for k in range(400)]) for m in (a, b)]
        both = np.outer(*mass)
        np.testing.assert_allclose(found, [np.tril(both, -1).sum(), np.trace(both), np.triu(both, 1).sum()], atol=1e-9)


def plain_expected_goals(rows: list) -> dict:
    """Expected goals of each fixture, counted anew from all earlier ones of its league."""
    prior, start, out = ratings.PRIOR_FIXTURES, ratings.PRIOR_GOALS, {}

    def averages(league, epoch):
        past = [r for r in rows if r["league_id"] == league and r["epoch"] < epoch and r["home"] is not None and r["away"] is not None]
        return past, [(sum(r[s] for r in past) + start) / (len(past) + 1) for s in ("home", "away")]

    for r in rows:
        past, (home, away) = averages(r["league_id"], r["epoch"])

        def rating(team, scored, own):
            got = usual = n = 0
            for p in past:
                means = averages(p["league_id"], p["epoch"])[1]
                for i, side in enumerate(("home", "away")):
                    if p[f"{side}_id"] == team:
                        which = i if scored else 1 - i
                        got, usual, n = got + (p["home"], p["away"])[which], usual + means[which], n + 1
            return (got + prior * own) / (usual + prior * own) if n else None

        parts = [rating(r["home_id"], True, home), rating(r["away_id"], False, home),
                 rating(r["away_id"], True, away), rating(r["home_id"], False, away)]
        out[r["match_id"]] = None if None in parts else (home * parts[0] * parts[1], away * parts[2] * parts[3])
    return out


def test_ratings_count_earlier_fixtures_only(spark):
    rng = np.random.default_rng(4)
    rows = []
    for i in range(120):  # made-up fixtures; several start at the same time
        home, away = map(int, rng.choice(6, 2, replace=False))
        score = [None, None] if i % 11 == 0 else [int(rng.poisson(1.5)), int(rng.poisson(1.1))]
        rows.append({"match_id": i, "league_id": i % 2, "epoch": int(rng.integers(60)), "home_id": home, "away_id": away,
                     "home": score[0], "away": None if i % 13 == 0 else score[1]})
    table = spark.createDataFrame([(*r.values(),) for r in rows + rows[:9]], (
        "match_id long, league_id long, epoch long, match_hometeam_id long, match_awayteam_id long, "
        "match_hometeam_score int, match_awayteam_score int"))
    want = plain_expected_goals(rows)
    found = ratings.poisson_forecasts(ratings.team_ratings(table.repartition(4))).collect()
    assert len(found) == len(rows)
    for r in found:
        if want[r["match_id"]] is None:
            assert r["exp_home"] is r["exp_away"] is r["p_home"] is None
        else:
            np.testing.assert_allclose([r["exp_home"], r["exp_away"]], want[r["match_id"]])
            assert abs(sum(r[p] for p in P) - 1) < 1e-9


def test_poisson_forecasts_beat_the_result_shares(spark, sf01):
    fx = read_fixtures(spark, sf01).dropDuplicates(["match_id"])
    h, a = F.col("match_hometeam_score"), F.col("match_awayteam_score")
    labels = fx.where(h.isNotNull() & a.isNotNull()).select("match_id", F.when(h > a, 1).when(h == a, 0).otherwise(2).alias("result"))
    scored = study.poisson_forecasts(spark, sf01).where("p_home is not null").join(labels, "match_id").checkpoint()
    n, *shares = scored.select(F.count("*"), *[F.avg((F.col("result") == k).cast("double")) for k in (1, 0, 2)]).first()
    own, naive = scored.select(F.avg(rps(*map(F.col, P), F.col("result"))),
                               F.avg(rps(*map(F.lit, shares), F.col("result")))).first()
    assert n > 1000 and own < naive


def test_importance_is_the_mean_loss_of_shuffled_values(spark):
    rng = np.random.default_rng(6)
    x = np.column_stack([rng.random((400, 2)), np.full(400, 0.5)])
    result = np.where(rng.random(400) < x[:, 0], 1, 2)
    rows = spark.createDataFrame([(i, v.tolist(), int(r)) for i, (v, r) in enumerate(zip(x, result))],
                                 "match_id long, x array<double>, result int")

    def home(v):
        return 0.1 + 0.7 * v[0] + 0.1 * v[1] + 0.1 * v[2]

    def forecast(df):
        return df.withColumn("p_home", home(F.col("x"))).withColumn("p_draw", F.lit(0.0)).withColumn("p_away", 1 - F.col("p_home"))

    found = {r["feature"]: (r["importance"], r["base_rps"]) for r in
             permutation_importance(forecast, rows, ["strong", "weak", "constant"], shuffles=25).collect()}
    loss = lambda p, r: (p - (r == 1)) ** 2
    base = np.mean([loss(home(v), r) for v, r in zip(x, result)])
    for i, name in enumerate(["strong", "weak", "constant"]):
        swapped = []
        for value in x[:, i]:  # every value in every row: the mean over all shuffles
            other = x.copy()
            other[:, i] = value
            swapped.append(np.mean(loss(home(other.T), result)))
        assert abs(found[name][0] - (np.mean(swapped) - base)) < 0.01 and abs(found[name][1] - base) < 1e-5
    assert found["constant"][0] == 0 and found["strong"][0] > 0.05
    empty = permutation_importance(forecast, rows.limit(0), ["a", "b"]).collect()
    assert [tuple(r) for r in empty] == [("a", None, None), ("b", None, None)]
