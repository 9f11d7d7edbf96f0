"""Who is measured: flow accounts, and how consults are classified.

Accounts are users of one landing source and type whose case-folded email is
outside the internal test domain.  Consults (meetings) link to accounts only by
case-folded email.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchlens.config import DashboardConfig
from launchlens.functions.columns import email_key, outside_domain, ts_lit

FLOW = "landing_source"


def flow_users(users: DataFrame, cfg: DashboardConfig, by_flow: bool = False) -> DataFrame:
    """Users of the measured type, outside the test domain, of the flow (or of every flow).

    Returns id, email_key, landing_source, created_at.  A null email never qualifies.
    """
    cond = (F.col("type") == cfg.user_type) & outside_domain("email", cfg.test_domain)
    if not by_flow:
        cond = cond & (F.col(FLOW) == cfg.flow)
    return users.filter(cond).select(
        "id", email_key("email").alias("email_key"), FLOW, "created_at")


def cohort_accounts(users: DataFrame, cfg: DashboardConfig, by_flow: bool = False) -> DataFrame:
    """Flow accounts created at or after launch: the base of every funnel stage."""
    return flow_users(users, cfg, by_flow).filter(F.col("created_at") >= ts_lit(cfg.launch))


def attended(as_of: dt.datetime) -> Column:
    """A consult that happened: state exactly 'scheduled', before `as_of`, no no-show mark."""
    cond = (F.col("state") == "scheduled") & (F.col("time") < ts_lit(as_of)) & F.col("user_no_show_at").isNull()
    return F.coalesce(cond, F.lit(False))


def upcoming(as_of: dt.datetime) -> Column:
    """A consult still to come: state exactly 'scheduled', at or after `as_of`."""
    return F.coalesce((F.col("state") == "scheduled") & (F.col("time") >= ts_lit(as_of)), F.lit(False))


def no_show() -> Column:
    """A consult marked as missed, in any state."""
    return F.col("user_no_show_at").isNotNull()


def meeting_status(meetings: DataFrame, cfg: DashboardConfig) -> DataFrame:
    """Every consult row with its case-folded email and three status flags at `as_of`."""
    return meetings.select(
        "id", email_key("user_email").alias("email_key"), "state", "time",
        attended(cfg.as_of).alias("attended"),
        upcoming(cfg.as_of).alias("upcoming"),
        no_show().alias("no_show"))


def meeting_flags(meetings: DataFrame, cfg: DashboardConfig, with_first_seen: bool = False) -> DataFrame:
    """Per case-folded email: any attended, any upcoming, any no-show, and the row count.

    Rows without an email are dropped before the shuffle.  With `with_first_seen`
    it also returns the earliest attended consult time.
    """
    rows = meetings.filter(F.col("user_email").isNotNull()).select(
        email_key("user_email").alias("email_key"),
        attended(cfg.as_of).alias("a"), upcoming(cfg.as_of).alias("u"), no_show().alias("x"), "time")
    aggs = [F.bool_or("a").alias("seen"), F.bool_or("u").alias("upcoming"),
            F.bool_or("x").alias("no_show"), F.count(F.lit(1)).alias("meetings")]
    if with_first_seen:
        aggs.append(F.min(F.when(F.col("a"), F.col("time"))).alias("first_seen_at"))
    return rows.groupBy("email_key").agg(*aggs)
