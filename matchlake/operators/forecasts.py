"""Contest forecasts: the forecast that counts per entrant and fixture, its
ranked probability score, leaderboards, blends and the submission string."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake.functions.calendar import iso_week, iso_year, utc_date
from matchlake.functions.labels import result as result_of
from matchlake.functions.odds import normalised_inverse
from matchlake.functions.scoring import rps
from matchlake.operators.fixtures import (
    closed_range, distinct_fixtures, inside_ids, is_played,
)
from matchlake.operators.quotes import closing_quotes

PROBS = ["p_home", "p_draw", "p_away"]


def kickoffs(fixtures: DataFrame) -> DataFrame:
    return distinct_fixtures(fixtures.select("match_id", "epoch", "league_id"))


def played_results(fixtures: DataFrame) -> DataFrame:
    """(match_id, epoch, league_id, result) of distinct played fixtures."""
    fx = distinct_fixtures(fixtures)
    return (fx.where(is_played(fx))
            .select("match_id", "epoch", "league_id",
                    result_of(F.col("match_hometeam_score"),
                              F.col("match_awayteam_score")).alias("result")))


def _last_before_kickoff(forecasts: DataFrame, fixtures: DataFrame,
                         require_probs: bool) -> DataFrame:
    fx = kickoffs(fixtures)
    f = forecasts.join(fx, "match_id")
    valid = F.col("submitted_epoch") < F.col("epoch")
    if require_probs:
        valid = valid & F.col("p_home").isNotNull() & F.col("p_draw").isNotNull() \
            & F.col("p_away").isNotNull()
    order = F.when(valid, F.struct("submitted_epoch", "forecast_id"))
    chosen = F.struct("forecast_id", "submitted_epoch", *PROBS)
    return (f.groupBy("forecaster", "match_id")
            .agg(F.max_by(chosen, order).alias("f"), F.count("*").alias("n_submissions"),
                 F.first("epoch").alias("epoch"), F.first("league_id").alias("league_id"))
            .where(F.col("f").isNotNull())
            .select("forecaster", "match_id", "f.forecast_id", "f.submitted_epoch",
                    *[F.col(f"f.{p}").alias(p) for p in PROBS],
                    "n_submissions", "epoch", "league_id"))


def latest_forecasts(forecasts: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Per (forecaster, match_id): the last forecast with three probabilities
    submitted before kick-off (ties by the greater forecast_id), plus the count
    of all the pair's submissions. Forecasts of unknown fixtures are dropped.

    One aggregate keyed by (forecaster, match_id): ``max_by`` ignores rows whose
    ordering is null, which is how invalid submissions are left out."""
    return _last_before_kickoff(forecasts, fixtures, True).drop("epoch", "league_id")


def scored_forecasts(forecasts: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Latest forecasts of played fixtures with result, kick-off and rps."""
    latest = _last_before_kickoff(forecasts, fixtures, True).drop("epoch", "league_id")
    played = played_results(fixtures)
    return (latest.join(played, "match_id")
            .withColumn("rps", rps(F.col("p_home"), F.col("p_draw"), F.col("p_away"),
                                   F.col("result"))))


def rps_per_row(forecasts: DataFrame, fixtures: DataFrame) -> DataFrame:
    return scored_forecasts(forecasts, fixtures).select("forecaster", "match_id", "result", "rps")


def rps_by_period(forecasts: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Mean rounded rps per entrant and ISO week of kick-off."""
    s = scored_forecasts(forecasts, fixtures)
    d = utc_date(F.col("epoch"))
    return (s.withColumns({"iso_year": iso_year(d), "iso_week": iso_week(d)})
            .groupBy("forecaster", "iso_year", "iso_week")
            .agg(F.count("*").alias("n_scored"), F.avg("rps").alias("mean_rps")))


def forecaster_leaderboard(forecasts: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Entrants ranked by mean rps (1 best; ties share the lower rank).

    The rank runs over one row per entrant, a table as small as the list of
    entrants, so a single ordered partition is fine there."""
    s = scored_forecasts(forecasts, fixtures)
    board = (s.groupBy("forecaster")
             .agg(F.count("*").alias("n_scored"), F.avg("rps").alias("mean_rps")))
    return board.withColumn("rank", F.rank().over(Window.orderBy("mean_rps")).cast("int"))


def blend_probabilities(latest: DataFrame, a: str, b: str, weight_a: float,
                        weight_b: float, divisor: float) -> DataFrame:
    """(weight_a * a + weight_b * b) / divisor for each probability, over the
    fixtures both entrants forecast; no renormalisation."""
    fa = latest.where(F.col("forecaster") == a).select(
        "match_id", *[F.col(p).alias(f"{p}_a") for p in PROBS])
    fb = latest.where(F.col("forecaster") == b).select(
        "match_id", *[F.col(p).alias(f"{p}_b") for p in PROBS])
    return fa.join(fb, "match_id").select("match_id", *[
        ((F.lit(weight_a) * F.col(f"{p}_a") + F.lit(weight_b) * F.col(f"{p}_b"))
         / F.lit(divisor)).alias(p) for p in PROBS])


def shortest_decimal(x: Column) -> Column:
    """Plain decimal text of a double with the fewest digits that read back
    to it (0.25, 0.1, 0.0005); 'NaN' for null."""
    text = x.cast("string")
    # Very small and very large values read like 1.25E-4: the point is moved in the text,
    # so that no digit is lost.
    sign, whole, part, power = (F.regexp_extract(text, r"^(-?)(\d)\.(\d+)E(-?\d+)$", i) for i in range(1, 5))
    digits = F.concat(whole, F.when(part == "0", F.lit("")).otherwise(part))
    power = power.try_cast("int")
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    padded = F.rpad(digits, F.greatest(F.length(digits), power + 1), "0")
    rest = F.substring(padded, power + 2, F.length(padded))
    large = F.concat(sign, F.substring(padded, F.lit(1), power + 1), F.lit("."),
                     F.when(rest == "", F.lit("0")).otherwise(rest))
    return (F.when(x.isNull(), F.lit("NaN")).when(~text.contains("E"), text)
            .when(power < 0, small).otherwise(large))


def submission_string(forecasts: DataFrame, fixtures: DataFrame, start: str, end: str,
                      league: int) -> DataFrame:
    """Per entrant, its last pre-kick-off forecasts of the period's league
    fixtures flattened to 'match_id,p_home,p_draw,p_away,...' in match_id order.

    A submission covers one period of one league, so each entrant's group is
    bounded by that period's fixtures."""
    fx = kickoffs(fixtures).where(closed_range(F.col("epoch"), start, end)
                                  & (F.col("league_id") == league))
    latest = _last_before_kickoff(inside_ids(forecasts, fx), fx, False)
    group = F.concat_ws(",", F.col("match_id").cast("string"),
                        *[shortest_decimal(F.col(p)) for p in PROBS])
    parts = F.array_sort(F.collect_list(F.struct("match_id", group.alias("text"))))
    return (latest.groupBy("forecaster")
            .agg(F.array_join(F.transform(parts, lambda s: s["text"]), ",").alias("submission")))


def prediction_output(test_fixtures: DataFrame, fixtures: DataFrame, latest: DataFrame,
                      entrant: str) -> DataFrame:
    """Every test fixture with stored team names and the entrant's latest
    forecast, null when it has none."""
    names = distinct_fixtures(fixtures.select("match_id", "match_hometeam_name",
                                              "match_awayteam_name"))
    ent = latest.where(F.col("forecaster") == entrant).select("match_id", *PROBS)
    return (test_fixtures.select("match_id").join(names, "match_id", "left")
            .join(ent, "match_id", "left")
            .select("match_id", "match_hometeam_name", "match_awayteam_name", *PROBS))


def source_scores(odds: DataFrame, fixtures: DataFrame, league: int) -> DataFrame:
    """``rps`` of every source's closing implied probabilities per played fixture of
    ``league``."""
    played = played_results(fixtures).where(F.col("league_id") == league)
    closing = closing_quotes(inside_ids(odds, played))
    p = normalised_inverse([F.col("odd_1"), F.col("odd_x"), F.col("odd_2")])
    return (closing.join(played.select("match_id", "epoch", "result"), "match_id")
            .select("odd_bookmakers", "match_id", "epoch", rps(p[0], p[1], p[2], F.col("result")).alias("rps")))


def bookmaker_baseline(odds: DataFrame, fixtures: DataFrame, league: int) -> DataFrame:
    """Each source scored as a forecaster over all played fixtures of ``league``."""
    return (source_scores(odds, fixtures, league).groupBy("odd_bookmakers")
            .agg(F.count("*").alias("n_matches"), F.avg("rps").alias("mean_rps")))


def source_rps(odds: DataFrame, fixtures: DataFrame, league: int) -> DataFrame:
    """Each source's mean score per weekly period and its rank among the period's
    sources; means equal to nine decimals share a rank."""
    day = utc_date(F.col("epoch"))
    means = (source_scores(odds, fixtures, league)
             .groupBy("odd_bookmakers", iso_year(day).alias("iso_year"), iso_week(day).alias("iso_week"))
             .agg(F.count("*").alias("n_scored"), F.avg("rps").alias("mean_rps")))
    order = Window.partitionBy("iso_year", "iso_week").orderBy(F.round("mean_rps", 9))
    return means.withColumn("rank", F.rank().over(order).cast("int"))
