"""Gap-free daily series of the flow since launch.

ac: accounts created per day.  tr: distinct accounts starting a trial per day
(one account can count on several days).  bk, md, rx: first-touch counts, each
account email (bk, md) or account id (rx) counted once on the day of its first
booking, first attended consult or first issued prescription since launch.

Every metric becomes rows of (group, day, metric values) that are stacked and
summed once, then laid on a calendar grid, so a quiet day reads 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from launchlens.config import DashboardConfig
from launchlens.functions.columns import email_key, ts_lit, utc_date
from launchlens.operators.calendar import date_spine, day_grid, gap_fill
from launchlens.operators.combine import stack_and_sum
from launchlens.plans.population import FLOW, attended, cohort_accounts

TREND_METRICS = ("ac", "tr", "bk", "md", "rx")


def first_touch_by_email(meetings: DataFrame, cfg: DashboardConfig) -> DataFrame:
    """Per case-folded email: first consult booked since launch and first attended since launch."""
    launch = ts_lit(cfg.launch)
    return meetings.filter(F.col("user_email").isNotNull()).groupBy(
        email_key("user_email").alias("email_key")).agg(
        F.min(F.when(F.col("created_at") >= launch, F.col("created_at"))).alias("booked_at"),
        F.min(F.when(attended(cfg.as_of) & (F.col("time") >= launch), F.col("time"))).alias("done_at"))


def daily_trend(users: DataFrame, subscriptions: DataFrame, meetings: DataFrame,
                prescriptions: DataFrame, cfg: DashboardConfig, by_flow: bool = False) -> DataFrame:
    """One row per day from launch to the refresh date (per landing source with `by_flow`).

    Id-keyed facts (trial days, first prescription) are stacked and meet the
    accounts in one join; email-keyed facts (first booking, first consult) meet
    the accounts' distinct emails in another.  Every fact side is one row per
    key and day before it is joined.
    """
    spark: SparkSession = users.sparkSession
    launch = ts_lit(cfg.launch)
    grp = [FLOW] if by_flow else []
    accounts = cohort_accounts(users, cfg, by_flow)
    if by_flow:
        accounts = accounts.filter(F.col(FLOW).isNotNull())

    ac = accounts.select(*grp, utc_date("created_at").alias("day"), F.lit(1).alias("ac"))

    trials = subscriptions.filter(F.col("trial_end_at").isNotNull() & (F.col("created_at") >= launch))
    trial_days = trials.select(F.col("user_id").alias("id"), utc_date("created_at").alias("day"),
                               F.lit(1).alias("tr"), F.lit(0).alias("rx")).distinct()
    issued = prescriptions.filter(F.col("issued_at").isNotNull() & (F.col("issued_at") >= launch))
    first_rx = issued.groupBy(F.col("patient_id").alias("id")).agg(
        utc_date(F.min("issued_at")).alias("day")).select("id", "day", F.lit(0).alias("tr"), F.lit(1).alias("rx"))
    by_id = trial_days.unionByName(first_rx).join(accounts.select(*grp, "id"), "id").drop("id")

    emails = accounts.select(*grp, "email_key").distinct()
    touches = first_touch_by_email(meetings, cfg).join(emails, "email_key")
    bk = touches.filter(F.col("booked_at").isNotNull()).select(
        *grp, utc_date("booked_at").alias("day"), F.lit(1).alias("bk"))
    md = touches.filter(F.col("done_at").isNotNull()).select(
        *grp, utc_date("done_at").alias("day"), F.lit(1).alias("md"))

    series = stack_and_sum([ac, by_id, bk, md], grp + ["day"], TREND_METRICS)
    if by_flow:
        grid = day_grid(accounts.select(FLOW).distinct(), cfg.launch_day, cfg.as_of_day)
    else:
        grid = date_spine(spark, cfg.launch_day, cfg.as_of_day)
    return gap_fill(grid, series, grp + ["day"], TREND_METRICS).orderBy(*grp, "day")
