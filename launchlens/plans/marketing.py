"""Where accounts come from, and how the measured flow compares with the one before it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchlens.config import UTC, DashboardConfig
from launchlens.functions.columns import MICROS_PER_DAY, email_key, outside_domain, ts_lit

NO_TAG = "(none)"
BASELINE_FLOW = "legacy_onboarding"
BASELINE = (dt.datetime(2026, 5, 1, tzinfo=UTC), dt.datetime(2026, 7, 1, tzinfo=UTC))
ID_STAGES = ("trial_started", "first_prescription", "app_installed")
EMAIL_STAGES = ("booked_consult", "meeting_done")
STAGES = ("trial_started", "booked_consult", "meeting_done", "first_prescription", "app_installed")


def channel_attribution(members: DataFrame, events: DataFrame, cfg: DashboardConfig, days: int = 30) -> DataFrame:
    """Accounts, trials, attended consults and prescriptions per marketing source.

    An account of `members` (see `funnel.funnel_members`) belongs to the tag of its
    last tagged event in the `days` before sign-up; accounts without one have a
    null source.  Tags are compared in lower case without surrounding spaces.
    """
    tag = F.lower(F.trim(F.col("properties")["utm_source"]))
    touches = (events.where(F.col("ts") >= ts_lit(cfg.launch - dt.timedelta(days=days)))
               .select("user_id", "ts", "event_id", tag.alias("source"))
               .where(F.col("user_id").isNotNull() & (F.col("source") != "") & (F.col("source") != NO_TAG)))
    age = F.unix_micros("created_at") - F.unix_micros("ts")
    last = (members.select("id", "created_at").distinct()
            .join(touches, (F.col("id") == F.col("user_id")) & age.between(0, days * MICROS_PER_DAY))
            .groupBy("id", "created_at").agg(F.max_by("source", F.struct("ts", "event_id")).alias("source")))
    return members.join(last, ["id", "created_at"], "left").groupBy("source").agg(
        F.count(F.lit(1)).alias("accounts"), F.count_if("trial").alias("trials"),
        F.count_if("meeting_done").alias("meeting_done"), F.count_if("prescribed").alias("prescribed"))


def _period(ts: Column, days: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(days * MICROS_PER_DAY)).cast("long")


def _around(facts: DataFrame, stages: tuple[str, ...], days: int) -> DataFrame:
    """Per key and period of `days`: each stage's last time in it and first time in the next one.

    They tell for any instant of the period whether the stage follows within
    `days`, so a key with very many facts and accounts never multiplies rows.
    """
    at, none = F.col("t"), F.lit(None).cast("timestamp")
    both = F.array(F.struct(_period(at, days).alias("period"), at.alias("last"), none.alias("next")),
                   F.struct((_period(at, days) - 1).alias("period"), none.alias("last"), at.alias("next")))
    rows = facts.where("key is not null and t is not null").select("key", "stage", F.explode(both).alias("r"))
    return rows.groupBy("key", F.col("r.period").alias("period")).agg(
        *[F.max(F.when(F.col("stage") == s, F.col("r.last"))).alias(f"{s}_last") for s in stages],
        *[F.min(F.when(F.col("stage") == s, F.col("r.next"))).alias(f"{s}_next") for s in stages])


def baseline_comparison(users: DataFrame, subscriptions: DataFrame, meetings: DataFrame, prescriptions: DataFrame,
                        device_tokens: DataFrame, cfg: DashboardConfig, days: int = 28) -> DataFrame:
    """How many accounts of the new flow ('n') and the old one ('o') reach each stage within `days` of sign-up.

    Only accounts whose `days` have passed count, so that both flows had equal
    time.  Always one row per arm and stage; pct is null for an arm without accounts.
    """
    created = F.col("created_at")
    arm = (F.when((F.col("landing_source") == cfg.flow) & (created >= ts_lit(cfg.launch)), "n")
           .when((F.col("landing_source") == BASELINE_FLOW) & (created >= ts_lit(BASELINE[0])) & (created < ts_lit(BASELINE[1])), "o"))
    accounts = (users.where((F.col("type") == cfg.user_type) & outside_domain("email", cfg.test_domain)
                            & (created <= ts_lit(cfg.as_of - dt.timedelta(days=days))))
                .select("id", email_key("email").alias("email"), "created_at", arm.alias("arm"), _period(created, days).alias("period"))
                .where("arm is not null"))

    def facts(df: DataFrame, key: str | Column, stage: str, t: str) -> DataFrame:
        return df.select((F.col(key) if isinstance(key, str) else key).alias("key"), F.lit(stage).alias("stage"), F.col(t).alias("t"))

    by_id = _around(facts(subscriptions.where("trial_end_at is not null"), "user_id", "trial_started", "created_at")
                    .union(facts(prescriptions, "patient_id", "first_prescription", "issued_at"))
                    .union(facts(device_tokens, "user_id", "app_installed", "created_at")), ID_STAGES, days)
    attended = meetings.where((F.col("state") == "scheduled") & F.col("user_no_show_at").isNull())
    by_email = _around(facts(meetings, email_key("user_email"), "booked_consult", "created_at")
                       .union(facts(attended, email_key("user_email"), "meeting_done", "time")), EMAIL_STAGES, days)
    joined = (accounts.join(by_id.withColumnRenamed("key", "id"), ["id", "period"], "left")
              .join(by_email.withColumnRenamed("key", "email"), ["email", "period"], "left"))

    def reached(stage: str) -> Column:
        soon = F.unix_micros(f"{stage}_next") - F.unix_micros("created_at") < days * MICROS_PER_DAY
        return F.coalesce(F.col(f"{stage}_last") >= created, F.lit(False)) | F.coalesce(soon, F.lit(False))

    counts = joined.agg(*[F.count_if(F.col("arm") == a).alias(a) for a in "no"],
                        *[F.count_if((F.col("arm") == a) & reached(s)).alias(f"{a}_{s}") for a in "no" for s in STAGES])
    rows = F.array(*[F.struct(F.lit(a).alias("arm"), F.lit(s).alias("stage"), F.col(a).alias("accounts"),
                              F.col(f"{a}_{s}").alias("reached")) for a in "no" for s in STAGES])
    return counts.select(F.inline(rows)).withColumn(
        "pct", F.when(F.col("accounts") > 0, 100 * F.col("reached") / F.col("accounts")))
