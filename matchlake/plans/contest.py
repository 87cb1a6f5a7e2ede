"""Contest queries over submitted forecasts and the odds sources as forecasters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchlake import defaults as D
from matchlake.operators import fixtures as fx
from matchlake.operators import forecasts as fc
from matchlake.plans.tables import write_table
from matchlake.session import input_key
from matchlake.sources import read_fixtures, read_forecasts, read_odds

DEFAULT_ENTRANT = "market_avg"
BLEND_A, BLEND_B = "market_avg", "poisson_base"
# Blend weights and divisor of the two-forecast blend; they sum to 3.3/3, so a
# blend of two normalised forecasts sums to 1.1.
BLEND_WEIGHT_A, BLEND_WEIGHT_B, BLEND_DIVISOR = 0.8, 2.5, 3.0


def latest_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.latest_forecasts(read_forecasts(spark, data_dir), read_fixtures(spark, data_dir))


def rps_per_row(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.rps_per_row(read_forecasts(spark, data_dir), read_fixtures(spark, data_dir))


def rps_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.rps_by_period(read_forecasts(spark, data_dir), read_fixtures(spark, data_dir))


def forecaster_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.forecaster_leaderboard(read_forecasts(spark, data_dir),
                                     read_fixtures(spark, data_dir))


def blend_probabilities(spark: SparkSession, data_dir: str, a: str = BLEND_A,
                        b: str = BLEND_B) -> DataFrame:
    latest = fc.latest_forecasts(read_forecasts(spark, data_dir), read_fixtures(spark, data_dir))
    return fc.blend_probabilities(latest, a, b, BLEND_WEIGHT_A, BLEND_WEIGHT_B, BLEND_DIVISOR)


def submission_string(spark: SparkSession, data_dir: str, start: str = D.TEST_START,
                      end: str = D.TEST_END) -> DataFrame:
    return fc.submission_string(read_forecasts(spark, data_dir), read_fixtures(spark, data_dir),
                                start, end, D.LEAGUE_ID)


def prediction_output(spark: SparkSession, data_dir: str, entrant: str = DEFAULT_ENTRANT,
                      out_root: str | None = None) -> DataFrame:
    """The test period's prediction table for one entrant, written as table
    ``predictions``."""
    fixtures = read_fixtures(spark, data_dir)
    test = fx.test_period(fixtures, D.TEST_START, D.TEST_END, D.LEAGUE_ID)
    latest = fc.latest_forecasts(read_forecasts(spark, data_dir), fixtures)
    return write_table(fc.prediction_output(test, fixtures, latest, entrant),
                       f"predictions/{input_key(data_dir)}", out_root)


def bookmaker_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.bookmaker_baseline(read_odds(spark, data_dir), read_fixtures(spark, data_dir),
                                 D.LEAGUE_ID)


def source_rps(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.source_rps(read_odds(spark, data_dir), read_fixtures(spark, data_dir), D.LEAGUE_ID)
