"""Event segmentation over a raw event log.

Copies of one event share an event_id, so event counts are distinct event ids;
distinct-user counts need no de-duplication at all, because a copy never adds
a user.  Day bounds are applied to the raw `ts` column so they reach the
Parquet scan as pushed filters.  A log that was landed by day has a `day` column;
there the bounds also select partitions, so that only the days asked for are read.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchlens.config import UTC
from launchlens.functions.columns import MICROS_PER_HOUR, ts_lit, utc_date
from launchlens.operators.calendar import all_periods, date_spine, gap_fill, period_start


def day_bounds(start: dt.date, end: dt.date) -> Column:
    """Instants whose UTC date lies in [start, end]."""
    lo = dt.datetime(start.year, start.month, start.day, tzinfo=UTC)
    hi = dt.datetime(end.year, end.month, end.day, tzinfo=UTC) + dt.timedelta(days=1)
    return (F.col("ts") >= ts_lit(lo)) & (F.col("ts") < ts_lit(hi))


def property_equals(key: str, value: str) -> Column:
    """properties[key] == value; an absent key fails."""
    return F.coalesce(F.col("properties")[key] == value, F.lit(False))


def select_events(events: DataFrame, names: list[str] | tuple[str, ...] | str, start: dt.date, end: dt.date,
                  where: Column | None = None) -> DataFrame:
    """Events with one of `names`, a UTC day in [start, end] and `where`, plus their `day`."""
    names = [names] if isinstance(names, str) else list(names)
    cond = F.col("event").isin(names) & day_bounds(start, end)
    if where is not None:
        cond = cond & where
    if "day" in events.columns:
        return events.filter(F.col("day").between(F.lit(start), F.lit(end)) & cond)
    return events.filter(cond).withColumn("day", utc_date("ts"))


def usage_by_period(events: DataFrame, units: Sequence[str], start: dt.date, end: dt.date) -> DataFrame:
    """Per event name, unit and period: events (distinct ids) and users (distinct in the whole period).

    Only events with a UTC day in [start, end] count, and only names with such an
    event appear, with every period that overlaps the range, quiet ones at 0.  The
    log is read once and reduced to one row per name, hour and user before the
    periods of all units are counted, so no unit needs a pass of its own.
    """
    rows = events.filter(day_bounds(start, end))
    if "day" in events.columns:
        rows = rows.filter(F.col("day").between(F.lit(start), F.lit(end)))
    hour = F.floor(F.unix_micros("ts") / MICROS_PER_HOUR).alias("hour")
    hourly = rows.select("event_id", "event", hour, "user_id").dropDuplicates(["event_id"]).groupBy("event", "hour", "user_id").agg(
        F.count(F.lit(1)).alias("events"))
    at = F.timestamp_micros(F.col("hour") * MICROS_PER_HOUR)
    periods = F.array(*[F.struct(F.lit(u).alias("unit"), period_start(at, u).alias("period_start")) for u in units])
    per_user = hourly.select("event", "user_id", "events", F.inline(periods)).groupBy("event", "unit", "period_start", "user_id").agg(
        F.sum("events").alias("events"))
    counts = per_user.groupBy("event", "unit", "period_start").agg(F.sum("events").alias("events"), F.count("user_id").alias("users"))
    every = F.array(*[F.struct(F.lit(u).alias("unit"), all_periods(start, end, u).alias("starts")) for u in units])
    grid = counts.select("event").distinct().select("event", F.inline(every)).select("event", "unit", F.explode("starts").alias("period_start"))
    return gap_fill(grid, counts, ["event", "unit", "period_start"], ["events", "users"])


def event_segmentation(events: DataFrame, event: str, start: dt.date, end: dt.date,
                       where: Column | None = None) -> DataFrame:
    """Per day in [start, end], zeros included: events (distinct ids) and users (distinct non-null ids).

    Events are de-duplicated on event_id first, so only one distinct aggregate
    (users) remains and Spark plans no row expansion.
    """
    picked = select_events(events, event, start, end, where).select("event_id", "day", "user_id")
    daily = picked.dropDuplicates(["event_id"]).groupBy("day").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users"))
    return gap_fill(date_spine(events.sparkSession, start, end), daily, ["day"], ["events", "users"])
