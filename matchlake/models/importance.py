"""How much a result forecaster depends on each feature."""

from __future__ import annotations

import math
import random
from collections.abc import Callable

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.functions.scoring import rps
from matchlake.operators.ranking import global_row_number
from matchlake.session import cut_lineage


def permutation_importance(forecast: Callable[[DataFrame], DataFrame], rows: DataFrame, names: list[str],
                           shuffles: int = 5, seed: int = 42) -> DataFrame:
    """Per feature the rise in mean ranked probability score when its values are shuffled
    among ``rows`` (``match_id, x, result``): ``feature, importance, base_rps``.

    ``forecast`` adds ``p_home, p_draw, p_away`` to rows with ``features``. All shuffles of
    all features are scored in one pass. Rows are numbered in random order, and a shuffle
    hands each row's values to the row at another place, so no task ever holds a whole
    column. Where a row gets the value it had, its forecast is not repeated."""
    spark = rows.sparkSession
    ordered = cut_lineage(global_row_number(
        rows.select("match_id", "x", "result"), [F.xxhash64(F.col("match_id"), F.lit(seed)), "match_id"], "place"))
    n = ordered.count()
    if not n:
        return spark.createDataFrame([(name, None, None) for name in names], "feature string, importance double, base_rps double")
    rng = random.Random(seed)

    def step() -> int:
        """A factor that maps the places onto themselves."""
        while math.gcd(found := rng.randrange(1, n + 1), n) != 1:
            pass
        return found

    moves = F.array(*[F.struct(F.lit(step()).cast("long").alias("step"), F.lit(rng.randrange(n)).cast("long").alias("shift"))
                      for _ in range(shuffles)])
    given = ordered.select("place", F.col("x").alias("other"), F.posexplode(moves).alias("turn", "move")).select(
        F.pmod(F.col("place") * F.col("move.step") + F.col("move.shift"), F.lit(n)).alias("place"), "other")

    def scored(df: DataFrame) -> DataFrame:
        return forecast(df.withColumn("features", array_to_vector("x"))).withColumn(
            "rps", rps(F.col("p_home"), F.col("p_draw"), F.col("p_away"), F.col("result")))

    base = cut_lineage(scored(ordered).select("place", F.col("rps").alias("own")))
    changed = (ordered.join(given, "place").withColumn("i", F.explode(F.sequence(F.lit(1), F.size("x"))))
               .where(F.element_at("x", F.col("i")) != F.element_at("other", F.col("i"))))
    swapped = F.concat(F.slice("x", F.lit(1), F.col("i") - 1), F.slice("other", F.col("i"), F.lit(1)),
                       F.slice("x", F.col("i") + 1, F.size("x")))
    rise = (scored(changed.select("place", "i", "result", swapped.alias("x"))).join(base, "place")
            .groupBy("i").agg((F.sum(F.col("rps") - F.col("own")) / (n * shuffles)).alias("importance")))
    index = spark.createDataFrame([(i, name) for i, name in enumerate(names, 1)], "i int, feature string")
    mean = base.agg(F.avg("own")).first()[0]
    return index.join(rise, "i", "left").select("feature", F.coalesce("importance", F.lit(0.0)).alias("importance"),
                                                F.lit(mean).alias("base_rps"))
