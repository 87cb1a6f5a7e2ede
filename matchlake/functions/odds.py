"""Bet variables, markets and odds arithmetic."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The bet markets used for features: home/draw/away, both teams to score, and
# over/under total-goal lines 1.5 to 4.5. Their 13 variables, in this order, are
# the feature variables.
MARKETS: list[list[str]] = [
    ["odd_1", "odd_x", "odd_2"],
    ["bts_yes", "bts_no"],
    ["o+1.5", "u+1.5"],
    ["o+2.5", "u+2.5"],
    ["o+3.5", "u+3.5"],
    ["o+4.5", "u+4.5"],
]
FEATURE_VARIABLES: list[str] = [v for m in MARKETS for v in m]
RESULT_VARIABLES: list[str] = MARKETS[0]
STATS: list[str] = ["min", "max", "first", "last", "mean"]


def column_name(variable: str) -> str:
    """Column-safe name of a bet variable: '+' and '.' become '_' (o+1.5 -> o_1_5)."""
    return variable.replace("+", "_").replace(".", "_")


def safe_name(text: str) -> str:
    """Identifier made of letters, digits and '_' for wide column names."""
    return re.sub(r"[^0-9A-Za-z_]", "_", text)


def valid_quote(value: Column, epoch: Column) -> Column:
    """Decimal odds are usable when above 1 and time-stamped."""
    return (value > 1) & epoch.isNotNull()


def present_sum(cols: list[Column]) -> Column:
    total = F.lit(0.0)
    for c in cols:
        total = total + F.coalesce(c, F.lit(0.0))
    return total


def normalised_inverse(odds: list[Column]) -> list[Column]:
    """Implied probabilities of one market: 1/odds divided by the sum over the
    present members, so a lone member gets 1.0 and absent members stay null."""
    inv = [F.lit(1.0) / o for o in odds]
    total = present_sum(inv)
    return [F.try_divide(q, total) for q in inv]
