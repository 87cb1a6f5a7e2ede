"""Kick-off calendar: UTC timestamps, ISO year/week, season and long weekends.

Everything is derived from epoch seconds with day arithmetic, so results do not
depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A season starts in ISO week 27: earlier weeks belong to the season that
# began the previous year.
SEASON_START_WEEK = 27


def utc_epoch(when: str | dt.datetime | dt.date) -> int:
    """Seconds since 1970-01-01 UTC of a UTC date or date-time ('2019-12-20',
    '2019-12-20 18:30'). A bare date means midnight."""
    if isinstance(when, str):
        when = dt.datetime.fromisoformat(when)
    if isinstance(when, dt.date) and not isinstance(when, dt.datetime):
        when = dt.datetime(when.year, when.month, when.day)
    if when.tzinfo is None:
        when = when.replace(tzinfo=dt.timezone.utc)
    return int(when.timestamp())


def to_ts(epoch: Column) -> Column:
    """Epoch seconds as a timestamp (an instant; null stays null)."""
    return F.timestamp_seconds(epoch)


def utc_date(epoch: Column) -> Column:
    """The UTC calendar date of epoch seconds."""
    return F.date_from_unix_date(F.floor(epoch / F.lit(86400)).cast("int"))


def iso_year(date: Column) -> Column:
    return F.extract(F.lit("YEAROFWEEK"), date).cast("int")


def iso_week(date: Column) -> Column:
    return F.weekofyear(date).cast("int")


def iso_weekday(date: Column) -> Column:
    """Monday 1 ... Sunday 7."""
    return F.extract(F.lit("DAYOFWEEK_ISO"), date).cast("int")


def season(date: Column) -> Column:
    y = iso_year(date)
    return F.when(iso_week(date) < SEASON_START_WEEK, y - 1).otherwise(y).cast("int")


def is_weekend(date: Column) -> Column:
    """Friday to Monday: the days league rounds are played on."""
    wd = iso_weekday(date)
    return (wd >= 5) | (wd == 1)


def calendar_columns(epoch: Column) -> dict[str, Column]:
    d = utc_date(epoch)
    return {
        "ts": to_ts(epoch),
        "season": season(d),
        "iso_year": iso_year(d),
        "iso_week": iso_week(d),
        "is_weekend": is_weekend(d),
    }
