"""The trial cohort and its lifecycle tree.

Members are the newest trial subscription since launch of each case-folded
email among flow accounts (account creation time is ignored).  Each member is
bucketed by its consults and subscription state, first match wins:
seen (attended a consult) -> gone (subscription inactive) -> scheduled
(a consult to come) -> stuck.  A null `active` is never 'gone'.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchlens.config import DashboardConfig
from launchlens.functions.columns import email_key, first_match, hours_between, percent, ts_lit, utc_date, week_start
from launchlens.operators.ranking import latest_per_key
from launchlens.plans.population import FLOW, flow_users, meeting_flags

BUCKETS = ("seen", "scheduled", "stuck", "gone")

VERDICT_QUALIFIED = "qualified"
VERDICT_UNQUALIFIED = "unqualified"


def latest_trial_per_email(users: DataFrame, subscriptions: DataFrame, cfg: DashboardConfig,
                           by_flow: bool = False) -> DataFrame:
    """Newest trial subscription since launch per case-folded email (ties: larger id).

    The trial and launch filters apply before the choice.  With `by_flow` the
    choice is made per (landing_source, email).
    """
    people = flow_users(users, cfg, by_flow).select(
        F.col("id").alias("user_id"), "email_key", FLOW)
    trials = subscriptions.filter(
        F.col("trial_end_at").isNotNull() & (F.col("created_at") >= ts_lit(cfg.launch))
    ).select(F.col("id").alias("subscription_id"), "user_id", "active", "created_at")
    order = ["created_at", "subscription_id"]
    # A user has one email, so the newest trial of an email is the newest of its
    # users' newest trials: reducing per user first leaves one row per user to join,
    # however many subscriptions a single user holds.
    per_user = latest_per_key(trials, ["user_id"], order, ["subscription_id", "active", "created_at"])
    candidates = per_user.join(people, "user_id")
    keys = [FLOW, "email_key"] if by_flow else ["email_key"]
    return latest_per_key(candidates, keys, order, ["user_id", "subscription_id", "created_at", "active"])


def lifecycle_bucket() -> Column:
    return first_match([
        ("seen", F.col("seen")),
        ("gone", ~F.col("active")),
        ("scheduled", F.col("upcoming")),
    ], "stuck")


def trial_cohort_members(users: DataFrame, subscriptions: DataFrame, meetings: DataFrame,
                         cfg: DashboardConfig, by_flow: bool = False,
                         with_first_seen: bool = False) -> DataFrame:
    """One row per cohort member with its subscription, consult flags and bucket."""
    members = latest_trial_per_email(users, subscriptions, cfg, by_flow)
    flags = meeting_flags(meetings, cfg, with_first_seen)
    joined = members.join(flags, "email_key", "left")
    cols = ([FLOW] if by_flow else []) + [
        "email_key", "user_id", "subscription_id",
        F.col("created_at").alias("subscription_created_at"), "active",
        F.coalesce("seen", F.lit(False)).alias("seen"),
        F.coalesce("upcoming", F.lit(False)).alias("upcoming"),
        F.coalesce("no_show", F.lit(False)).alias("no_show"),
        F.coalesce("meetings", F.lit(0)).cast("long").alias("meetings"),
    ]
    if with_first_seen:
        cols.append("first_seen_at")
    return joined.select(*cols).withColumn("bucket", lifecycle_bucket())


def _count(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def lifecycle_counts(members: DataFrame, by: Sequence[str] = (), detail: bool = True) -> DataFrame:
    """The lifecycle tree per group of `by`: buckets, unsubscribes and stuck reasons."""
    b = F.col("bucket")
    stuck = b == "stuck"
    aggs = [F.count(F.lit(1)).alias("trials")] + [_count(b == name).alias(name) for name in BUCKETS]
    aggs.append(_count(~F.col("active")).alias("unsub"))
    if detail:
        aggs += [
            _count(~F.col("active") & F.col("seen")).alias("unsub_after_dr"),
            _count(stuck & F.col("no_show")).alias("st_noshow"),
            _count(stuck & ~F.col("no_show") & (F.col("meetings") == 0)).alias("st_never"),
            _count(stuck & ~F.col("no_show") & (F.col("meetings") > 0)).alias("st_cancel"),
        ]
    grouped = members.groupBy(*by) if by else members
    return grouped.agg(*aggs)


def trial_cohort(users: DataFrame, subscriptions: DataFrame, meetings: DataFrame,
                 cfg: DashboardConfig) -> DataFrame:
    """One row: trials, the four buckets, unsub, unsub_after_dr and the three stuck reasons."""
    return lifecycle_counts(trial_cohort_members(users, subscriptions, meetings, cfg))


def trial_cohort_by_week(users: DataFrame, subscriptions: DataFrame, meetings: DataFrame,
                         cfg: DashboardConfig) -> DataFrame:
    """The lifecycle tree per Monday-start week of the chosen subscription's creation."""
    members = trial_cohort_members(users, subscriptions, meetings, cfg).withColumn(
        "week_start", week_start(utc_date("subscription_created_at")))
    return lifecycle_counts(members, ["week_start"], detail=False)


def trial_cohort_by_flow(users: DataFrame, subscriptions: DataFrame, meetings: DataFrame,
                         cfg: DashboardConfig) -> DataFrame:
    """The lifecycle tree per landing source (null is its own group)."""
    members = trial_cohort_members(users, subscriptions, meetings, cfg, by_flow=True)
    return lifecycle_counts(members, [FLOW], detail=False)


def live_profiles(health_profiles: DataFrame) -> DataFrame:
    """Each user's current health profile: not soft-deleted, newest update (ties: larger id)."""
    live = health_profiles.filter(F.col("deleted_at").isNull())
    return latest_per_key(live, ["user_id"], ["updated_at", "id"], ["qualification_status"])


def verdict(status: Column) -> Column:
    """The doctor's verdict: qual, disq, or none for anything else or missing."""
    return (F.when(status == VERDICT_QUALIFIED, F.lit("qual"))
            .when(status == VERDICT_UNQUALIFIED, F.lit("disq"))
            .otherwise(F.lit("none")))


def doctor_verdicts(users: DataFrame, subscriptions: DataFrame, meetings: DataFrame,
                    health_profiles: DataFrame, cfg: DashboardConfig) -> DataFrame:
    """Cohort members who attended a consult, with the doctor's verdict from the health database."""
    return member_verdicts(trial_cohort_members(users, subscriptions, meetings, cfg), health_profiles)


def member_verdicts(members: DataFrame, health_profiles: DataFrame) -> DataFrame:
    """The doctor's verdict on those of the cohort's members who attended a consult."""
    reached = members.filter(F.col("seen"))
    profiles = live_profiles(health_profiles)
    return reached.join(profiles, "user_id", "left").select(
        "user_id", "active", "qualification_status",
        verdict(F.col("qualification_status")).alias("verdict"))


def outcome_split(users: DataFrame, subscriptions: DataFrame, meetings: DataFrame,
                  health_profiles: DataFrame, cfg: DashboardConfig) -> DataFrame:
    """Verdicts of reached members, split by subscription state; no row when nobody is reached."""
    return verdict_counts(doctor_verdicts(users, subscriptions, meetings, health_profiles, cfg))


def verdict_counts(verdicts: DataFrame) -> DataFrame:
    """One row: members by verdict and subscription state; no row without members."""
    active, inactive = F.col("active"), ~F.col("active")
    cells = []
    for prefix, state in (("sub", active), ("unsub", inactive)):
        for name in ("qual", "disq", "none"):
            cells.append(_count(state & (F.col("verdict") == name)).alias(f"{prefix}_{name}"))
    out = verdicts.agg(
        F.count(F.lit(1)).alias("reached"),
        _count(F.col("active").isNotNull() & (F.col("verdict") == "qual")).alias("qualified"),
        _count(F.col("active").isNotNull() & (F.col("verdict") == "disq")).alias("disqualified"),
        *cells)
    return out.filter(F.col("reached") > 0)


def time_to_consult_quantiles(users: DataFrame, subscriptions: DataFrame, meetings: DataFrame,
                              cfg: DashboardConfig, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of hours from trial start to first attended consult.

    `percentile_approx` keeps a bounded sketch per partition, so the rank error
    is at most members / `accuracy` whatever the cohort size.
    """
    members = trial_cohort_members(users, subscriptions, meetings, cfg, with_first_seen=True)
    hours = members.filter(F.col("seen")).select(
        hours_between("first_seen_at", "subscription_created_at").alias("hours"))
    q = F.percentile_approx("hours", [0.5, 0.9], accuracy)
    return hours.agg(F.count("hours").alias("members"), q.alias("q")).select(
        "members", F.col("q")[0].alias("p50_hours"), F.col("q")[1].alias("p90_hours"))


def no_show_rate(users: DataFrame, subscriptions: DataFrame, meetings: DataFrame,
                 cfg: DashboardConfig) -> DataFrame:
    """How often trial-cohort members miss consults that were due before the refresh instant.

    A due consult is a row on a member's email (any case) timed before `as_of`
    that was either still scheduled (state exactly 'scheduled') or marked as
    missed; it was missed when it carries a no-show mark, attended otherwise.
    One row: members with a due consult, due, missed, attended, and the missed
    share as a one-decimal percentage (half-to-even, 0 of 0 gives 0.0).
    Consults are reduced to counts per email before they meet the members.
    """
    members = latest_trial_per_email(users, subscriptions, cfg).select("email_key")
    due = meetings.filter(
        F.col("user_email").isNotNull() & (F.col("time") < ts_lit(cfg.as_of))
        & ((F.col("state") == "scheduled") | F.col("user_no_show_at").isNotNull()))
    per_email = due.groupBy(email_key("user_email").alias("email_key")).agg(
        F.count(F.lit(1)).alias("due"), F.count_if(F.col("user_no_show_at").isNotNull()).alias("missed"))
    joined = members.join(per_email, "email_key")
    totals = joined.agg(
        F.count(F.lit(1)).alias("members"),
        F.coalesce(F.sum("due"), F.lit(0)).cast("long").alias("due"),
        F.coalesce(F.sum("missed"), F.lit(0)).cast("long").alias("missed"))
    return totals.select("members", "due", "missed", (F.col("due") - F.col("missed")).alias("attended"),
                         percent("missed", "due").alias("pct"))
