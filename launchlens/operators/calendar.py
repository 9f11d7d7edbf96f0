"""Calendar spines and gap filling.

A spine is generated with `sequence` and `explode`, so its size is the number
of days in the range (bounded by the calendar, never by the data).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from launchlens.functions.columns import MICROS_PER_DAY, MICROS_PER_HOUR, utc_date, week_start


def day_sequence(start: dt.date, end: dt.date) -> Column:
    """Every date from `start` to `end` inclusive; empty when `end` < `start`."""
    s, e = F.lit(start).cast("date"), F.lit(end).cast("date")
    return F.when(s <= e, F.sequence(s, e, F.expr("INTERVAL 1 DAY"))).otherwise(
        F.array().cast("array<date>"))


def date_spine(spark: SparkSession, start: dt.date, end: dt.date, name: str = "day") -> DataFrame:
    """One row per date from `start` to `end` inclusive."""
    return spark.range(1).select(F.explode(day_sequence(start, end)).alias(name))


def day_grid(groups: DataFrame, start: dt.date, end: dt.date, name: str = "day") -> DataFrame:
    """Every (group, date) pair: each row of `groups` repeated once per date."""
    return groups.select("*", F.explode(day_sequence(start, end)).alias(name))


UNITS = ("hour", "day", "week", "month")


def period_start(at: Column, unit: str) -> Column:
    """The first instant of the UTC hour, day, week (from Monday) or month that an instant lies in."""
    day = utc_date(at)
    if unit == "hour":
        return F.timestamp_micros(F.floor(F.unix_micros(at) / MICROS_PER_HOUR) * MICROS_PER_HOUR)
    first = {"day": day, "week": week_start(day), "month": F.trunc(day, "month")}[unit]
    return F.timestamp_micros(F.unix_date(first).cast("bigint") * MICROS_PER_DAY)


def all_periods(start: dt.date, end: dt.date, unit: str) -> Column:
    """The starts of all periods that overlap the days from `start` to `end`, as an array."""
    days = day_sequence(start, end)
    midnight = lambda d: F.timestamp_micros(F.unix_date(d).cast("bigint") * MICROS_PER_DAY)
    if unit == "hour":
        hours = lambda d: F.transform(F.sequence(F.lit(0), F.lit(23)), lambda h: F.timestamp_micros(
            F.unix_date(d).cast("bigint") * MICROS_PER_DAY + h * MICROS_PER_HOUR))
        return F.flatten(F.transform(days, hours))
    return F.array_distinct(F.transform(days, lambda d: period_start(midnight(d), unit)))


def gap_fill(spine: DataFrame, series: DataFrame, keys: Sequence[str], metrics: Sequence[str]) -> DataFrame:
    """Left-join `series` to `spine` on `keys`; missing metric values become 0."""
    out = spine.join(series, list(keys), "left")
    return out.select(*keys, *[F.coalesce(F.col(m), F.lit(0)).cast("long").alias(m) for m in metrics])
