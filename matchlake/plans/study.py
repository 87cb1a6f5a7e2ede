"""The forecasting study's feature build and its relational queries.

``FeatureBuild`` holds the stages from raw odds and fixtures to the labelled
feature matrix; each stage is built once per object. The odds features, which
feed the source means, the null filter and the gap filling, are written as a
Parquet table once, as is the finished matrix, which feeds many jobs.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake import defaults as D
from matchlake.functions.odds import FEATURE_VARIABLES
from matchlake.operators import features as feat
from matchlake.operators import fixtures as fx
from matchlake.operators import approx, form, outlook, quotes, ratings, splits, standings, stats, timeline
from matchlake.plans.tables import write_table
from matchlake.session import cut_lineage, input_key
from matchlake.sources import read_fixtures, read_odds


@dataclass(frozen=True)
class StudyParams:
    league: int = D.LEAGUE_ID
    selection_start: str = D.SELECTION_START
    selection_end: str = D.SELECTION_END
    source_ratio: float = D.SOURCE_RATIO
    na_ratio: float = D.NA_RATIO
    test_start: str = D.TEST_START
    test_end: str = D.TEST_END
    n_folds: int = D.N_FOLDS
    seed: int = D.FOLD_SEED
    test_share: float = D.TEST_SHARE


@dataclass
class FeatureBuild:
    spark: SparkSession
    data_dir: str
    params: StudyParams = field(default_factory=StudyParams)
    out_root: str | None = None

    def _written(self, df: DataFrame, name: str) -> DataFrame:
        return write_table(df, f"{name}/{input_key(self.data_dir)}", self.out_root)

    @cached_property
    def odds(self) -> DataFrame:
        return read_odds(self.spark, self.data_dir)

    @cached_property
    def fixtures(self) -> DataFrame:
        return read_fixtures(self.spark, self.data_dir)

    @cached_property
    def sources(self) -> DataFrame:
        p = self.params
        return quotes.source_selection(self.odds, self.fixtures, p.selection_start,
                                       p.selection_end, p.league, p.source_ratio)

    @cached_property
    def features(self) -> DataFrame:
        return self._written(feat.odds_features(self.odds, self.sources), "odds_features")

    @cached_property
    def kept(self) -> DataFrame:
        return self._written(feat.feature_null_filter(self.features, self.params.na_ratio), "kept_features")

    @cached_property
    def means(self) -> DataFrame:
        return feat.odds_feature_means(self.features)

    @cached_property
    def filled(self) -> DataFrame:
        return feat.odds_features_filled(self.features, self.kept, self.means)

    @cached_property
    def complete_form(self) -> DataFrame:
        return form.complete_form(self.fixtures)

    @cached_property
    def matrix(self) -> DataFrame:
        return self._written(feat.feature_matrix(self.filled, self.complete_form, self.fixtures),
                             "feature_matrix")

    @cached_property
    def labelled(self) -> DataFrame:
        """One row per matrix fixture: match_id, result, total_score, over_under."""
        return self._written(feat.labelled_ids(self.filled, self.complete_form, self.fixtures), "labelled")

    @cached_property
    def split(self) -> DataFrame:
        return cut_lineage(splits.chrono_split(self.labelled, self.fixtures,
                                               self.params.test_share))

    @cached_property
    def test_fixtures(self) -> DataFrame:
        p = self.params
        return fx.test_period(self.fixtures, p.test_start, p.test_end, p.league)


# ---- fixtures ---------------------------------------------------------------

def scan_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fixtures table with kick-off as a UTC timestamp."""
    f = read_fixtures(spark, data_dir)
    return f.withColumn("ts", F.timestamp_seconds("epoch"))


def scan_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The odds table with the quote time as a UTC timestamp."""
    o = read_odds(spark, data_dir)
    return o.withColumn("ts", F.timestamp_seconds("odd_epoch"))


def filter_open_range(spark: SparkSession, data_dir: str) -> DataFrame:
    p = StudyParams()
    return fx.filter_open_range(read_fixtures(spark, data_dir), p.selection_start,
                                p.selection_end, p.league)


def filter_test_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return FeatureBuild(spark, data_dir).test_fixtures


def filter_played(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.filter_played(read_fixtures(spark, data_dir))


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.drop_incomplete(read_fixtures(spark, data_dir))


def semi_join_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotes of played league fixtures in the source-selection range."""
    p = StudyParams()
    ids = fx.played_league_ids(read_fixtures(spark, data_dir), p.selection_start,
                               p.selection_end, p.league)
    return fx.inside_ids(read_odds(spark, data_dir), ids)


def anti_join_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixtures outside the test period: the training candidates."""
    b = FeatureBuild(spark, data_dir)
    return fx.outside_ids(b.fixtures, b.test_fixtures)


def match_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.match_labels(read_fixtures(spark, data_dir))


def label_recode(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.label_recode(fx.match_labels(read_fixtures(spark, data_dir)))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.calendar_features(read_fixtures(spark, data_dir))


def row_slice(spark: SparkSession, data_dir: str, start: int = 40, stop: int = 50) -> DataFrame:
    return splits.row_slice(read_fixtures(spark, data_dir), D.LEAGUE_ID, start, stop)


# ---- form -------------------------------------------------------------------

def team_match_union(spark: SparkSession, data_dir: str) -> DataFrame:
    return form.team_match_union(read_fixtures(spark, data_dir)).drop("epoch")


def team_match_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return form.team_match_flags(read_fixtures(spark, data_dir))


def league_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every team's place in the league table before each of its fixtures."""
    return standings.league_position(read_fixtures(spark, data_dir))


def poisson_forecasts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Result forecasts of all fixtures from team ratings, which are written first."""
    rated = write_table(ratings.team_ratings(read_fixtures(spark, data_dir)), f"team_ratings/{input_key(data_dir)}", root)
    return ratings.poisson_forecasts(rated)


def season_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every team's chance of each final position in its league's latest season."""
    return outlook.season_outlook(read_fixtures(spark, data_dir))


def form_last1(spark: SparkSession, data_dir: str) -> DataFrame:
    return form.form_group(read_fixtures(spark, data_dir), "last1")


def form_last5(spark: SparkSession, data_dir: str) -> DataFrame:
    return form.form_group(read_fixtures(spark, data_dir), "last5")


def form_expanding(spark: SparkSession, data_dir: str) -> DataFrame:
    return form.form_group(read_fixtures(spark, data_dir), "expanding")


def form_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    return form.form_group(read_fixtures(spark, data_dir), "by_side")


def form_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return form.form_features_long(read_fixtures(spark, data_dir))


def home_away_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return form.home_away_join(read_fixtures(spark, data_dir))


def form_diffs(spark: SparkSession, data_dir: str) -> DataFrame:
    return form.form_diffs(read_fixtures(spark, data_dir))


# ---- quotes and odds features ----------------------------------------------

def filter_in_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return quotes.filter_in_list(read_odds(spark, data_dir), FEATURE_VARIABLES)


def pivot_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return quotes.pivot_quotes(read_odds(spark, data_dir))


def implied_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    return quotes.implied_probability(read_odds(spark, data_dir))


def closing_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return quotes.closing_quotes(read_odds(spark, data_dir))


def market_timeline(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The sources' joint forecast over the week before kick-off. The mean score per lead
    time is written as a table of its own."""
    found = write_table(timeline.market_timeline(read_odds(spark, data_dir), read_fixtures(spark, data_dir)),
                        f"market_timeline/{input_key(data_dir)}", root)
    write_table(timeline.scores_by_lead(found), f"market_timeline_report/{input_key(data_dir)}", root)
    return found


def source_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    return FeatureBuild(spark, data_dir).sources


def odds_features(spark: SparkSession, data_dir: str) -> DataFrame:
    b = FeatureBuild(spark, data_dir)
    return feat.odds_features(b.odds, b.sources)


def odds_feature_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return FeatureBuild(spark, data_dir).means


def feature_null_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return FeatureBuild(spark, data_dir).kept


def odds_features_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    return FeatureBuild(spark, data_dir).filled


def odds_features_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled odds features, one row per fixture and a column per kept feature.

    The kept-feature names are a small dimension (sources x 65 at most) and
    are read to name the columns."""
    b = FeatureBuild(spark, data_dir)
    names = sorted(r["name"] for r in b.kept.select(feat.feature_name().alias("name")).collect())
    return feat.odds_features_wide(b.filled, names)


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.feature_profile(FeatureBuild(spark, data_dir).kept)


# ---- the labelled matrix and what is derived from it -----------------------

def feature_matrix(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """The labelled long feature matrix, written as table ``feature_matrix``."""
    return FeatureBuild(spark, data_dir, out_root=out_root).matrix


def outer_join_test_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every test fixture with names and whether complete odds and form exist."""
    b = FeatureBuild(spark, data_dir)
    names = fx.distinct_fixtures(b.fixtures.select(
        "match_id", "match_hometeam_name", "match_awayteam_name"))
    has_odds = b.filled.select("match_id").distinct().withColumn("has_odds", F.lit(True))
    has_form = b.complete_form.select("match_id").withColumn("has_form", F.lit(True))
    return (b.test_fixtures.select("match_id").join(names, "match_id", "left")
            .join(has_odds, "match_id", "left").join(has_form, "match_id", "left")
            .select("match_id", "match_hometeam_name", "match_awayteam_name",
                    F.coalesce("has_odds", F.lit(False)).alias("has_odds"),
                    F.coalesce("has_form", F.lit(False)).alias("has_form")))


def chrono_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return FeatureBuild(spark, data_dir).split


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    b = FeatureBuild(spark, data_dir)
    return splits.stratified_folds(b.labelled, b.params.n_folds, b.params.seed)


def plain_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    b = FeatureBuild(spark, data_dir)
    return splits.plain_folds(b.labelled, b.params.n_folds)


def select_prefix(spark: SparkSession, data_dir: str, prefix: str = "Crownline_",
                  names: list[str] | None = None) -> DataFrame:
    """Matrix feature names starting with ``prefix`` (exact) and, when given,
    also in ``names``."""
    m = FeatureBuild(spark, data_dir).matrix
    out = m.select("feature").distinct().where(F.col("feature").startswith(F.lit(prefix)))
    if names is not None:
        out = out.where(F.col("feature").isin(*names))
    return out


def mse_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Squared error of exp_goal5 as a total-goals forecast, per split."""
    b = FeatureBuild(spark, data_dir)
    exp = b.complete_form.select("match_id", "exp_goal5")
    rows = (b.split.join(b.labelled.select("match_id", "total_score"), "match_id")
            .join(exp, "match_id"))
    return (rows.groupBy("split")
            .agg(F.count("*").alias("n"),
                 F.avg(F.pow(F.col("total_score") - F.col("exp_goal5"), 2)).alias("mse")))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.class_weights(FeatureBuild(spark, data_dir).labelled)


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.standardize(FeatureBuild(spark, data_dir).matrix)


def gram_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.gram_matrix(FeatureBuild(spark, data_dir).matrix)


def class_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.class_moments(FeatureBuild(spark, data_dir).matrix)


def lasso_alpha_max(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.lasso_alpha_max(FeatureBuild(spark, data_dir).matrix)


# ---- approximate summaries --------------------------------------------------

def approx_source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_source_coverage(read_odds(spark, data_dir))


def approx_odds_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_odds_quantiles(read_odds(spark, data_dir))
