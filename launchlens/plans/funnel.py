"""Funnel stages of flow accounts.

Stages are independent flags, not a sequence: an account can be both in an
active and in a cancelled trial.  Subscription, prescription and app-install
facts attach by user id; consults attach by case-folded email, so accounts
sharing an email share their consult stages and those stages are counted as
distinct emails.

All id-keyed facts are reduced to one row per user in a single aggregate over
their union (one shuffle) before they meet the accounts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchlens.config import DashboardConfig
from launchlens.functions.columns import email_key, utc_date, week_start
from launchlens.plans.population import FLOW, attended, cohort_accounts

ID_STAGES = ("trial", "in_trial", "cancelled", "prescribed", "installed")
EMAIL_STAGES = ("booked", "meeting_done")
STAGES = ("trial", "in_trial", "cancelled", "booked", "meeting_done", "prescribed", "installed")


def _fact_rows(df: DataFrame, user_col: str, **flags) -> DataFrame:
    cols = [F.col(user_col).alias("user_id")]
    for stage in ID_STAGES:
        cols.append(F.coalesce(flags.get(stage, F.lit(False)), F.lit(False)).alias(stage))
    return df.select(*cols)


def stage_flags_by_user(subscriptions: DataFrame, prescriptions: DataFrame | None,
                        device_tokens: DataFrame | None) -> DataFrame:
    """Per user id: trial, in_trial, cancelled, prescribed, installed (false for a table not given)."""
    trials = subscriptions.filter(F.col("trial_end_at").isNotNull())
    rows = _fact_rows(trials, "user_id", trial=F.lit(True),
                      in_trial=F.col("active"), cancelled=~F.col("active"))
    if prescriptions is not None:
        rows = rows.unionByName(_fact_rows(
            prescriptions.filter(F.col("issued_at").isNotNull()), "patient_id", prescribed=F.lit(True)))
    if device_tokens is not None:
        rows = rows.unionByName(_fact_rows(device_tokens, "user_id", installed=F.lit(True)))
    return rows.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        *[F.bool_or(s).alias(s) for s in ID_STAGES])


def stage_flags_by_email(meetings: DataFrame, cfg: DashboardConfig) -> DataFrame:
    """Per case-folded email: booked (any consult row) and meeting_done (an attended one)."""
    return meetings.filter(F.col("user_email").isNotNull()).groupBy(
        email_key("user_email").alias("email_key")).agg(
        F.lit(True).alias("booked"), F.bool_or(attended(cfg.as_of)).alias("meeting_done"))


def funnel_members(users: DataFrame, subscriptions: DataFrame, meetings: DataFrame,
                   prescriptions: DataFrame, device_tokens: DataFrame | None, cfg: DashboardConfig,
                   by_flow: bool = False) -> DataFrame:
    """One row per flow account with a boolean per funnel stage."""
    accounts = cohort_accounts(users, cfg, by_flow)
    by_user = stage_flags_by_user(subscriptions, prescriptions, device_tokens)
    by_email = stage_flags_by_email(meetings, cfg)
    joined = (accounts.join(by_user, accounts["id"] == by_user["user_id"], "left")
              .join(by_email, "email_key", "left"))
    cols = ([FLOW] if by_flow else []) + ["id", "email_key", "created_at"]
    return joined.select(*cols, *[F.coalesce(F.col(s), F.lit(False)).alias(s) for s in STAGES])


def grouped_stage_counts(accounts: DataFrame, subscriptions: DataFrame, meetings: DataFrame,
                         prescriptions: DataFrame | None, device_tokens: DataFrame | None, cfg: DashboardConfig,
                         by: Sequence[str] = (), stages: Sequence[str] = STAGES) -> DataFrame:
    """Stage counts per group without joining consult flags to individual accounts.

    Accounts meet their id-keyed flags one to one, are reduced to one row per
    (group, email), and only then meet the per-email consult flags, again one to
    one.  An email shared by a third of all accounts therefore never fans out a
    join; it is one row by the time consults are attached.  Tables that none of
    `stages` needs may be None.
    """
    by = list(by)
    by_user = stage_flags_by_user(subscriptions, prescriptions, device_tokens)
    id_stages = [s for s in stages if s in ID_STAGES]
    with_ids = accounts.join(by_user, accounts["id"] == by_user["user_id"], "left")
    per_email = with_ids.groupBy(*by, "email_key").agg(
        F.count(F.lit(1)).alias("accounts"),
        *[F.count_if(F.coalesce(F.col(s), F.lit(False))).alias(s) for s in id_stages])
    per_email = per_email.join(stage_flags_by_email(meetings, cfg), "email_key", "left")
    renamed = {"trial": "trials"}
    sums = [F.coalesce(F.sum("accounts"), F.lit(0)).cast("long").alias("accounts")]
    for s in stages:
        if s in ID_STAGES:
            sums.append(F.coalesce(F.sum(s), F.lit(0)).cast("long").alias(renamed.get(s, s)))
        else:
            sums.append(F.count_if(F.coalesce(F.col(s), F.lit(False))).cast("long").alias(s))
    grouped = per_email.groupBy(*by) if by else per_email
    return grouped.agg(*sums)


def funnel_counts(users: DataFrame, subscriptions: DataFrame, meetings: DataFrame,
                  prescriptions: DataFrame, device_tokens: DataFrame, cfg: DashboardConfig) -> DataFrame:
    """One row of independent stage counts; zeros when there are no accounts."""
    accounts = cohort_accounts(users, cfg)
    return grouped_stage_counts(accounts, subscriptions, meetings, prescriptions, device_tokens, cfg).select(
        "accounts", "trials", "in_trial", "cancelled", "booked", "meeting_done", "prescribed", "installed")


def funnel_by_flow(users: DataFrame, subscriptions: DataFrame, meetings: DataFrame,
                   prescriptions: DataFrame, device_tokens: DataFrame, cfg: DashboardConfig) -> DataFrame:
    """Stage counts per landing source (as stored; null is a group)."""
    accounts = cohort_accounts(users, cfg, by_flow=True)
    counts = grouped_stage_counts(accounts, subscriptions, meetings, prescriptions, device_tokens, cfg, [FLOW])
    return counts.select(
        FLOW, "accounts", "trials", "in_trial", "cancelled", "booked", "meeting_done", "prescribed", "installed")


def funnel_by_week(users: DataFrame, subscriptions: DataFrame, meetings: DataFrame,
                   prescriptions: DataFrame, device_tokens: DataFrame, cfg: DashboardConfig) -> DataFrame:
    """Stage counts per Monday-start week of account creation."""
    accounts = cohort_accounts(users, cfg).withColumn("week_start", week_start(utc_date("created_at")))
    stages = ("trial", "booked", "meeting_done", "prescribed", "installed")
    counts = grouped_stage_counts(accounts, subscriptions, meetings, prescriptions, device_tokens, cfg,
                                  ["week_start"], stages)
    return counts.select("week_start", "accounts", "trials", "booked", "meeting_done", "prescribed", "installed")
