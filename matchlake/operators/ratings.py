"""Team ratings from past goals, and result forecasts from Poisson goal counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake.operators.fixtures import distinct_fixtures

#: Fixtures of an average team that are added to every team's record, so that few results
#: say little.
PRIOR_FIXTURES = 10.0
#: Goals of one side in a fixture before a league has any result.
PRIOR_GOALS = 1.35


def team_ratings(fixtures: DataFrame) -> DataFrame:
    """Attack and defence of both sides before every fixture: ``match_id, home_away,
    team_id, attack, defence, league_goals``.

    A rating is the ratio of a team's goals (scored: attack, conceded: defence) to those of
    an average team in the same fixtures; home and away fixtures have their own averages.
    Only fixtures of the same league with both scores and an earlier kick-off count. The
    ratings are null before a team's first one."""
    fx = distinct_fixtures(fixtures)
    home, away = F.col("match_hometeam_score"), F.col("match_awayteam_score")
    scored = home.isNotNull() & away.isNotNull()
    # A league's kick-off times are summed up first, so its window stays short.
    league = fx.groupBy("league_id", "epoch").agg(
        F.count(F.when(scored, 1)).alias("n"), F.sum(F.when(scored, home)).alias("home"), F.sum(F.when(scored, away)).alias("away"))
    before = Window.partitionBy("league_id").orderBy("epoch").rowsBetween(Window.unboundedPreceding, -1)

    def mean(goals: str) -> Column:
        total, n = (F.coalesce(F.sum(c).over(before), F.lit(0)) for c in (goals, "n"))
        return (total + PRIOR_GOALS) / (n + 1)

    league = league.select("league_id", "epoch", mean("home").alias("home_goals"), mean("away").alias("away_goals"))

    def side(tag: str, own: str, other: str) -> Column:
        return F.struct(F.lit(tag).alias("home_away"), F.col(f"match_{own}team_id").alias("team_id"),
                        F.when(scored, F.col(f"match_{own}team_score")).alias("scored"),
                        F.when(scored, F.col(f"match_{other}team_score")).alias("conceded"),
                        F.col(f"{own}_goals").alias("league_goals"), F.col(f"{other}_goals").alias("other_goals"))

    teams = fx.join(league, ["league_id", "epoch"]).select(
        "match_id", "league_id", "epoch", F.inline(F.array(side("Home", "home", "away"), side("Away", "away", "home"))))
    past = Window.partitionBy("league_id", "team_id").orderBy("epoch").rangeBetween(Window.unboundedPreceding, -1)

    def rating(goals: str, average: str) -> Column:
        usual = F.when(F.col(goals).isNotNull(), F.col(average))
        added = PRIOR_FIXTURES * F.col(average)
        return (F.sum(goals).over(past) + added) / (F.sum(usual).over(past) + added)

    return teams.select("match_id", "home_away", "team_id", rating("scored", "league_goals").alias("attack"),
                        rating("conceded", "other_goals").alias("defence"), "league_goals")


def poisson_result(home: Column, away: Column) -> Column:
    """Probabilities of home win, draw and away win (a struct ``p_home, p_draw, p_away``)
    when both sides' goals are independent Poisson counts with these means."""
    most = F.greatest(home, away)
    last = F.ceil(most + 12 * F.sqrt(most) + 20).cast("int")
    zero = F.lit(0.0)
    start = F.struct(F.exp(-home).alias("h"), F.exp(-away).alias("a"), zero.alias("h_less"), zero.alias("a_less"),
                     zero.alias("p_home"), zero.alias("p_draw"), zero.alias("p_away"))

    def add(s: Column, goals: Column) -> Column:
        """Add the scores in which the better side has this many goals."""
        return F.struct((s.h * home / (goals + 1)).alias("h"), (s.a * away / (goals + 1)).alias("a"),
                        (s.h_less + s.h).alias("h_less"), (s.a_less + s.a).alias("a_less"),
                        (s.p_home + s.h * s.a_less).alias("p_home"), (s.p_draw + s.h * s.a).alias("p_draw"),
                        (s.p_away + s.a * s.h_less).alias("p_away"))

    return F.aggregate(F.sequence(F.lit(0), last), start, add, lambda s: F.struct(s.p_home, s.p_draw, s.p_away))


def poisson_forecasts(ratings: DataFrame) -> DataFrame:
    """Expected goals and result probabilities per fixture from both sides' ratings."""
    def of(side: str, value: str) -> Column:
        return F.max(F.when(F.col("home_away") == side, F.col(value)))

    both = ratings.groupBy("match_id").agg(*[of(s, v).alias(f"{v}_{s}") for s in ("Home", "Away")
                                             for v in ("attack", "defence", "league_goals")])
    goals = both.select("match_id", (F.col("league_goals_Home") * F.col("attack_Home") * F.col("defence_Away")).alias("exp_home"),
                        (F.col("league_goals_Away") * F.col("attack_Away") * F.col("defence_Home")).alias("exp_away"))
    known = F.col("exp_home").isNotNull() & F.col("exp_away").isNotNull()
    p = F.when(known, poisson_result(F.col("exp_home"), F.col("exp_away")))
    return goals.select("match_id", F.when(known, F.col("exp_home")).alias("exp_home"),
                        F.when(known, F.col("exp_away")).alias("exp_away"), p.alias("p")).select(
        "match_id", "exp_home", "exp_away", "p.p_home", "p.p_draw", "p.p_away")
