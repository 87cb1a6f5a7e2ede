"""Ranked probability score of a home/draw/away forecast."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchlake.functions.labels import DRAW, HOME_WIN

RPS_DECIMALS = 5


def rps(p_home: Column, p_draw: Column, p_away: Column, result: Column,
        decimals: int | None = RPS_DECIMALS) -> Column:
    """Ranked probability score over the ordered outcomes home, draw, away.

    Half the sum of squared differences between the cumulative forecast and
    the cumulative outcome. Probabilities are used as given; the last term is
    non-zero only when they do not sum to 1. Rounded half-up when ``decimals``
    is given."""
    h = F.when(result == HOME_WIN, F.lit(1.0)).otherwise(F.lit(0.0))
    d = F.when(result == DRAW, F.lit(1.0)).otherwise(F.lit(0.0))
    c1 = p_home - h
    c2 = p_home + p_draw - h - d
    c3 = p_home + p_draw + p_away - F.lit(1.0)
    score = (c1 * c1 + c2 * c2 + c3 * c3) / F.lit(2.0)
    return F.round(score, decimals) if decimals is not None else score
