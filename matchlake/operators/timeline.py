"""The sources' joint forecast of a fixture as kick-off comes near."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlake.functions import labels as L
from matchlake.functions.odds import RESULT_VARIABLES, column_name, normalised_inverse
from matchlake.functions.scoring import rps
from matchlake.operators.fixtures import SCORES, distinct_fixtures, is_played
from matchlake.operators.quotes import pivot_quotes

DAY = 86_400
PROBS = ["p_home", "p_draw", "p_away"]


def market_timeline(odds: DataFrame, fixtures: DataFrame, days: int = 7) -> DataFrame:
    """Mean implied probabilities over all sources, for each fixture and each whole number
    of days before kick-off up to ``days``, with their ranked probability score.

    A source counts with its last complete home/draw/away quote from before that time,
    however old. Only the last quote of each source and day is kept before days without a
    new one are filled, so the long table is reduced first. Fixtures that are not played
    have no score."""
    scores = [F.col(c) for c in SCORES]
    kick_off = distinct_fixtures(fixtures.select("match_id", "epoch", "match_status", *SCORES)).select(
        "match_id", "epoch", F.when(is_played(fixtures), L.result(*scores)).alias("result"))
    parts = normalised_inverse([F.col(column_name(v)) for v in RESULT_VARIABLES])
    quotes = pivot_quotes(odds, RESULT_VARIABLES).na.drop().select(
        "match_id", "odd_bookmakers", "odd_epoch", *[p.alias(n) for p, n in zip(parts, PROBS)])
    ahead = F.col("epoch") - F.col("odd_epoch")
    # a quote is known at 0 to ``lead`` days before kick-off
    last = (quotes.join(kick_off, "match_id").where(ahead > 0)
            .withColumn("lead", F.least(F.floor((ahead - 1) / DAY), F.lit(days)).cast("int"))
            .groupBy("match_id", "odd_bookmakers", "lead")
            .agg(*[F.max_by(p, "odd_epoch").alias(p) for p in PROBS], F.max("result").alias("result")))
    later = F.lag("lead").over(Window.partitionBy("match_id", "odd_bookmakers").orderBy("lead"))
    current = last.withColumn("from", F.coalesce(later + 1, F.lit(0))).select(
        "match_id", "result", *PROBS, F.explode(F.sequence("from", "lead")).alias("lead_days"))
    joint = current.groupBy("match_id", "lead_days").agg(
        F.count("*").alias("n_sources"), *[F.avg(p).alias(p) for p in PROBS], F.max("result").alias("result"))
    score = F.when(F.col("result").isNotNull(), rps(*map(F.col, PROBS), F.col("result"), decimals=None))
    return joint.select("match_id", "lead_days", "n_sources", *PROBS, score.alias("rps"))


def scores_by_lead(timeline: DataFrame, days: int = 7) -> DataFrame:
    """Mean score per number of days, over the fixtures that have all of them."""
    whole = timeline.where("rps is not null").groupBy("match_id").count().where(F.col("count") == days + 1)
    return (timeline.join(whole, "match_id", "left_semi").groupBy("lead_days")
            .agg(F.count("*").alias("n"), F.avg("rps").alias("mean_rps")))
