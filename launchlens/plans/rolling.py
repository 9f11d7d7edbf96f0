"""Unique users of any range of days, from small summaries kept for each day.

Distinct users of several days are not the sum of the days.  So each series keeps
one sketch per day (HyperLogLog, at most 16 KB), and sketches of any days can be
merged without reading an event again.  Merging is idempotent: late events, copies
and repeated runs only add another sketch for the day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from launchlens.config import DashboardConfig
from launchlens.operators.calendar import date_spine, gap_fill
from launchlens.operators.segmentation import property_equals, select_events

PRECISION = 14  # 2^14 registers: a standard error under 1 %
SCHEMA = "series string, users binary, day date"


def add_day_sketches(events: DataFrame, cfg: DashboardConfig, start: dt.date, folder: str) -> None:
    """Add one sketch of users per series and day from `start` to the refresh date to the table in `folder`.

    Series are 'visitors' of the marketing site and the onboarding steps of the flow.
    """
    names = {e: s for s, e in cfg.steps} | {cfg.site_visit_event: "visitors"}
    series = F.create_map(*[F.lit(x) for pair in names.items() for x in pair])[F.col("event")]
    rows = select_events(events, list(names), start, cfg.as_of_day,
                         (F.col("event") == cfg.site_visit_event) | property_equals("landing_source", cfg.flow))
    sketches = rows.where("user_id is not null").groupBy(series.alias("series"), "day").agg(
        F.hll_sketch_agg("user_id", F.lit(PRECISION)).alias("users"))
    sketches.repartition("day").write.mode("append").partitionBy("day").parquet(folder)


def day_sketches(spark: SparkSession, folder: str) -> DataFrame:
    """The stored sketches (series, users, day); a day can have several."""
    return spark.read.schema(SCHEMA).parquet(folder)


def users_between(sketches: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per series, the estimated distinct users on any day from `start` to `end`, reading only those days."""
    days = sketches.where(F.col("day").between(F.lit(start), F.lit(end)))
    return days.groupBy("series").agg(F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users"))


def rolling_users(sketches: DataFrame, cfg: DashboardConfig, windows: Sequence[int] = (7, 28)) -> DataFrame:
    """Per series and day since launch: estimated distinct users of that day and the days before it, for each window length."""
    spark = sketches.sparkSession
    first = F.greatest("day", F.lit(cfg.launch_day))
    last = F.least(F.date_add("day", max(windows) - 1), F.lit(cfg.as_of_day))
    ends = F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 1 DAY")))
    spread = sketches.select("series", "users", F.col("day").alias("seen"), F.explode(ends).alias("day"))
    counts = spread.groupBy("series", "day").agg(*[
        F.hll_sketch_estimate(F.hll_union_agg(F.when(F.date_diff("day", "seen") < n, F.col("users")))).alias(f"users_{n}") for n in windows])
    names = spark.createDataFrame([("visitors",), *((s,) for s, _ in cfg.steps)], "series string")
    grid = names.select("series", F.explode(F.lit([cfg.launch_day + dt.timedelta(days=k) for k in range((cfg.as_of_day - cfg.launch_day).days + 1)])).alias("day"))
    return gap_fill(grid, counts, ["series", "day"], [f"users_{n}" for n in windows])
