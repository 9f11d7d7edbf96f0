"""Product-event analyses: lead-form opens, site visitors and onboarding steps.

All ranges are inclusive UTC days from launch to the refresh date, taken from
the event time `ts` (not its arrival time), so a late event counts on the day
it happened.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchlens.config import DashboardConfig
from launchlens.functions.columns import estimated_distinct
from launchlens.operators.calendar import date_spine, gap_fill
from launchlens.operators.combine import stack_and_sum
from launchlens.operators.segmentation import event_segmentation as _segmentation
from launchlens.operators.segmentation import property_equals, select_events


def flow_only(cfg: DashboardConfig) -> Column:
    return property_equals("landing_source", cfg.flow)


def _spine(events: DataFrame, cfg: DashboardConfig) -> DataFrame:
    return date_spine(events.sparkSession, cfg.launch_day, cfg.as_of_day)


def daily_activity(events: DataFrame, cfg: DashboardConfig) -> DataFrame:
    """All that a refresh needs of the event log, read once: (series, day, id), each id once per series and day.

    Series 'opens' has the ids of lead-form page views, 'visitors' those of the
    site's users, and each onboarding step those of its users.
    """
    names = {e: s for s, e in cfg.steps} | dict.fromkeys(cfg.lead_form_views, "opens") | {cfg.site_visit_event: "visitors"}
    series = F.create_map(*[F.lit(x) for pair in names.items() for x in pair])[F.col("event")]
    rows = select_events(events, list(names), cfg.launch_day, cfg.as_of_day, (F.col("event") == cfg.site_visit_event) | flow_only(cfg))
    ids = F.when(series == "opens", F.col("event_id")).otherwise(F.col("user_id"))
    return rows.select(series.alias("series"), "day", ids.alias("id")).filter("id is not null").distinct()


def daily_count(activity: DataFrame, series: str, cfg: DashboardConfig) -> DataFrame:
    """Ids per day of one series of `daily_activity`, quiet days included, in a column named like the series."""
    daily = activity.filter(F.col("series") == series).groupBy("day").agg(F.count(F.lit(1)).alias(series))
    return gap_fill(_spine(activity, cfg), daily, ["day"], [series])


def daily_opens(events: DataFrame, cfg: DashboardConfig) -> DataFrame:
    """Lead-form page views of the flow per day, both spellings of the event added."""
    opens = select_events(events, cfg.lead_form_views, cfg.launch_day, cfg.as_of_day, flow_only(cfg))
    daily = opens.groupBy("day").agg(F.count_distinct("event_id").alias("opens"))
    return gap_fill(_spine(events, cfg), daily, ["day"], ["opens"])


def daily_visitors(events: DataFrame, cfg: DashboardConfig, approximate: bool = False) -> DataFrame:
    """Distinct site visitors per day, all traffic (the site event has no flow).

    With `approximate`, a small sketch per day replaces the exact distinct count.
    """
    visits = select_events(events, cfg.site_visit_event, cfg.launch_day, cfg.as_of_day)
    count = estimated_distinct("user_id") if approximate else F.count_distinct("user_id")
    daily = visits.groupBy("day").agg(count.alias("visitors"))
    return gap_fill(_spine(events, cfg), daily, ["day"], ["visitors"])


def visitors_by_host(events: DataFrame, cfg: DashboardConfig) -> DataFrame:
    """Distinct site visitors per day and site host (a visitor can count under both hosts)."""
    visits = select_events(events, cfg.site_visit_event, cfg.launch_day, cfg.as_of_day)
    return visits.groupBy("day", F.col("properties")["host"].alias("host")).agg(
        F.count_distinct("user_id").alias("visitors"))


def opens_by_platform(events: DataFrame, cfg: DashboardConfig) -> DataFrame:
    """Flow lead-form page views and distinct users per day and platform property."""
    opens = select_events(events, cfg.lead_form_views, cfg.launch_day, cfg.as_of_day, flow_only(cfg))
    opens = opens.select("event_id", "day", F.col("properties")["platform"].alias("platform"), "user_id")
    return opens.dropDuplicates(["event_id"]).groupBy("day", "platform").agg(
        F.count(F.lit(1)).alias("opens"), F.count_distinct("user_id").alias("users"))


def _step_name(cfg: DashboardConfig) -> Column:
    pairs = []
    for step, event in cfg.steps:
        pairs += [F.lit(event), F.lit(step)]
    return F.create_map(*pairs)[F.col("event")]


def _all_steps(events: DataFrame, cfg: DashboardConfig) -> DataFrame:
    return events.sparkSession.createDataFrame([(s,) for s, _ in cfg.steps], "step string")


def step_users(events: DataFrame, cfg: DashboardConfig) -> DataFrame:
    """Per onboarding step: the sum of daily distinct users and the distinct users over the range.

    The first is what the dashboard shows (a user active on two days counts
    twice); the second is the true number of people.  All steps are present.
    """
    names = [e for _, e in cfg.steps]
    rows = select_events(events, names, cfg.launch_day, cfg.as_of_day,
                         flow_only(cfg) & F.col("user_id").isNotNull())
    return step_counts(rows.select(_step_name(cfg).alias("series"), "day", F.col("user_id").alias("id")).distinct(), cfg)


def step_counts(activity: DataFrame, cfg: DashboardConfig) -> DataFrame:
    """`step_users` from rows of `daily_activity`."""
    steps = activity.filter(F.col("series").isin([s for s, _ in cfg.steps]))
    per_step = steps.groupBy(F.col("series").alias("step")).agg(
        F.count(F.lit(1)).alias("users_summed"), F.count_distinct("id").alias("users_distinct"))
    return stack_and_sum([per_step, _all_steps(activity, cfg)], ["step"], ["users_summed", "users_distinct"])


def approx_step_users(events: DataFrame, cfg: DashboardConfig) -> DataFrame:
    """Distinct users per onboarding step over the range, estimated with one sketch per step."""
    names = [e for _, e in cfg.steps]
    rows = select_events(events, names, cfg.launch_day, cfg.as_of_day, flow_only(cfg))
    per_step = rows.groupBy(_step_name(cfg).alias("step")).agg(estimated_distinct("user_id").alias("users"))
    return stack_and_sum([per_step, _all_steps(events, cfg)], ["step"], ["users"])


def event_segmentation(events: DataFrame, cfg: DashboardConfig, event: str,
                       where: tuple[str, str] | None = None) -> DataFrame:
    """Daily events and unique users of one event over the dashboard range."""
    cond = property_equals(*where) if where else None
    return _segmentation(events, event, cfg.launch_day, cfg.as_of_day, cond)
