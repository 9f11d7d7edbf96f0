"""What accounts need and do after sign-up: due messages, and weeks in which they use the app."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchlens.config import APP_OPENED_EVENT, DashboardConfig
from launchlens.functions.columns import MICROS_PER_DAY, ts_lit, utc_date, week_start
from launchlens.plans.cohort import member_verdicts, trial_cohort_members
from launchlens.plans.population import cohort_accounts
from launchlens.sources.tables import Tables

TRIAL_ENDING_DAYS = 3


def unfinished_profiles(t: Tables, cfg: DashboardConfig) -> DataFrame:
    """Emails whose accounts verified a code but never completed their name."""
    names = dict(cfg.steps)
    verified, completed = (F.col("event") == names[s] for s in ("otp_verified", "name_completed"))
    taken = t.product_events.where((verified | completed) & (F.col("ts") < ts_lit(cfg.as_of))).groupBy(F.col("user_id").alias("id")).agg(
        F.bool_or(verified).alias("verified"), F.bool_or(completed).alias("completed"))
    emails = cohort_accounts(t.users, cfg).join(taken, "id").groupBy("email_key").agg(
        F.bool_or("verified").alias("verified"), F.bool_or("completed").alias("completed"))
    return emails.where("verified and not completed").select("email_key")


def journey_audiences(t: Tables, cfg: DashboardConfig) -> DataFrame:
    """Who is due which message of the patient journey now: catalog position, campaign id and email.

    By position: 3 an unfinished profile, 6 no consult booked, 7 a missed consult, 8 a
    cancelled one, 11 approved but without the app, 12 an active trial that ends within
    three days.  One person can be due several.
    """
    members = trial_cohort_members(t.users, t.subscriptions, t.meetings, cfg)
    stuck = F.col("bucket") == "stuck"
    position = F.when(F.col("no_show"), 7).when(F.col("meetings") == 0, 6).otherwise(8)
    approved = member_verdicts(members, t.health_profiles).where("verdict = 'qual'").select("user_id")
    without_app = members.join(approved, "user_id", "left_semi").join(t.device_tokens, "user_id", "left_anti")
    soon = F.timestamp_micros(F.unix_micros(ts_lit(cfg.as_of)) + F.lit(TRIAL_ENDING_DAYS * MICROS_PER_DAY))
    ending = t.subscriptions.where((F.col("trial_end_at") >= ts_lit(cfg.as_of)) & (F.col("trial_end_at") < soon)).select(
        F.col("id").alias("subscription_id"))
    due = [unfinished_profiles(t, cfg).withColumn("position", F.lit(3)), members.where(stuck).withColumn("position", position),
           without_app.withColumn("position", F.lit(11)),
           members.where("active").join(ending, "subscription_id", "left_semi").withColumn("position", F.lit(12))]
    due = reduce(DataFrame.unionByName, [d.select("position", "email_key") for d in due])
    return due.join(t.campaign_catalog.select("position", F.col("id").alias("campaign_id")), "position").select(
        "position", "campaign_id", "email_key")


def weekly_retention(t: Tables, cfg: DashboardConfig) -> DataFrame:
    """Per sign-up week and week since sign-up: accounts that have lived through it, and those that used the app in it."""
    week = 7 * MICROS_PER_DAY
    since = lambda at: F.floor((F.unix_micros(at) - F.unix_micros("created_at")) / week).cast("int")
    accounts = cohort_accounts(t.users, cfg).select(
        "id", "created_at", week_start(utc_date("created_at")).alias("cohort_week"), since(ts_lit(cfg.as_of)).alias("weeks")).where("weeks > 0")
    lived = accounts.groupBy("cohort_week", "weeks").agg(F.count(F.lit(1)).alias("accounts")).select(
        "cohort_week", F.explode(F.sequence(F.lit(0), F.col("weeks") - 1)).alias("week_no"), "accounts", F.lit(0).alias("active"))
    opened = t.product_events.where(F.col("event") == APP_OPENED_EVENT).select(F.col("user_id").alias("id"), "ts")
    used = opened.join(accounts, "id").withColumn("week_no", since(F.col("ts"))).where("ts >= created_at and week_no < weeks")
    used = used.select("id", "cohort_week", "week_no").distinct().groupBy("cohort_week", "week_no").agg(F.count(F.lit(1)).alias("active"))
    both = lived.unionByName(used.withColumn("accounts", F.lit(0))).groupBy("cohort_week", "week_no").agg(
        F.sum("accounts").alias("accounts"), F.sum("active").alias("active"))
    return both.withColumn("pct", 100 * F.col("active") / F.col("accounts"))
