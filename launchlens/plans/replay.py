"""Replaying the guarded refresh once per day since launch.

Refresh k runs at midnight R_k = launch + k days (k = 1 .. N, the last one at
or before the refresh instant) and sees only rows that had landed before R_k:
accounts and subscriptions by creation time, consults by creation time (and a
consult counts as done once its time has passed), form responses by landing
time, summary captures by capture time.

Each cumulative funnel count at R_k is the number of entities whose qualifying
instant is before R_k, so one pass computes every entity's qualifying instant,
turns it into the first refresh index that sees it, and a running sum over the
refresh index (a window over at most N rows per stage) gives all N values at
once.  The sanity gate is then a recurrence, each refresh gated against the
previous refresh's output; it runs as a fold over each stage's N values.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from launchlens.config import DashboardConfig
from launchlens.functions.columns import MICROS_PER_DAY, email_key, ts_lit
from launchlens.plans.forms import counted_since, flatten_responses
from launchlens.operators.segmentation import property_equals, select_events
from launchlens.plans.population import cohort_accounts
from launchlens.plans.refresh import gate

GATED = ("lead_form_opened", "lead_form_completed", "eligible", "account_created",
         "trial_started", "booked_consult", "meeting_done")

REPLAY_SCHEMA = ("k int, refreshed_at timestamp, stage string, new_value long, old_value double, "
                 "value double, reason string")


def refresh_count(cfg: DashboardConfig) -> int:
    return max(0, int((cfg.as_of - cfg.launch) / dt.timedelta(days=1)))


def first_refresh(t: Column, cfg: DashboardConfig) -> Column:
    """Index k of the first refresh whose instant is after `t` (1 for anything before launch)."""
    since = F.unix_micros(t) - F.unix_micros(ts_lit(cfg.launch))
    return F.greatest(F.floor(since / F.lit(MICROS_PER_DAY)) + 1, F.lit(1)).cast("int")


def first_refresh_at_or_after(t: Column, cfg: DashboardConfig) -> Column:
    """Index k of the first refresh whose instant is at or after `t`."""
    since = F.unix_micros(t) - F.unix_micros(ts_lit(cfg.launch))
    return F.greatest(F.ceil(since / F.lit(MICROS_PER_DAY)), F.lit(1)).cast("int")


def _arrivals(df: DataFrame, stage: str, t: str, cfg: DashboardConfig) -> DataFrame:
    return df.select(F.lit(stage).alias("stage"), first_refresh(F.col(t), cfg).alias("k"))


def qualifying_arrivals(t, cfg: DashboardConfig) -> DataFrame:
    """(stage, k) per counted entity: the refresh from which it is counted."""
    accounts = cohort_accounts(t.users, cfg)
    parts = [_arrivals(accounts, "account_created", "created_at", cfg)]

    first_trial = (t.subscriptions.filter(F.col("trial_end_at").isNotNull())
                   .groupBy(F.col("user_id").alias("id")).agg(F.min("created_at").alias("trial_at")))
    trials = accounts.join(first_trial, "id").select(F.greatest("created_at", "trial_at").alias("t"))
    parts.append(_arrivals(trials, "trial_started", "t", cfg))

    emails = accounts.groupBy("email_key").agg(F.min("created_at").alias("account_at"))
    consults = t.meetings.filter(F.col("user_email").isNotNull()).groupBy(
        email_key("user_email").alias("email_key")).agg(
        F.min("created_at").alias("booked_at"),
        F.min(F.when((F.col("state") == "scheduled") & F.col("user_no_show_at").isNull(),
                     F.greatest("created_at", "time"))).alias("done_at"))
    per_email = emails.join(consults, "email_key")
    parts.append(_arrivals(per_email.select(F.greatest("account_at", "booked_at").alias("t")),
                           "booked_consult", "t", cfg))
    done = per_email.filter(F.col("done_at").isNotNull()).select(F.greatest("account_at", "done_at").alias("t"))
    parts.append(_arrivals(done, "meeting_done", "t", cfg))

    for stage, cond in (("in_trial", F.col("active")), ("cancelled_in_trial", ~F.col("active"))):
        subs = (t.subscriptions.filter(F.col("trial_end_at").isNotNull() & F.coalesce(cond, F.lit(False)))
                .groupBy(F.col("user_id").alias("id")).agg(F.min("created_at").alias("at")))
        parts.append(_arrivals(accounts.join(subs, "id").select(F.greatest("created_at", "at").alias("t")),
                               stage, "t", cfg))
    issued = (t.prescriptions.filter(F.col("issued_at").isNotNull())
              .groupBy(F.col("patient_id").alias("id")).agg(F.min(F.greatest("created_at", "issued_at")).alias("at")))
    parts.append(_arrivals(accounts.join(issued, "id").select(F.greatest("created_at", "at").alias("t")),
                           "first_prescription", "t", cfg))
    installs = t.device_tokens.groupBy(F.col("user_id").alias("id")).agg(F.min("created_at").alias("at"))
    parts.append(_arrivals(accounts.join(installs, "id").select(F.greatest("created_at", "at").alias("t")),
                           "app_installed", "t", cfg))

    step_names = [e for _, e in cfg.steps]
    pairs = []
    for step, event in cfg.steps:
        pairs += [F.lit(event), F.lit(step)]
    steps = (select_events(t.product_events, step_names, cfg.launch_day, cfg.as_of_day,
                           property_equals("landing_source", cfg.flow) & F.col("user_id").isNotNull())
             .groupBy(F.create_map(*pairs)[F.col("event")].alias("step"), "day", "user_id")
             .agg(F.min("received_at").alias("at")))
    parts.append(steps.select(F.col("step").alias("stage"), first_refresh(F.col("at"), cfg).alias("k")))

    responses = flatten_responses(t.form_responses.filter(F.col("form_id") == cfg.form_id)).filter(counted_since(cfg))
    parts.append(_arrivals(responses, "lead_form_completed", "landed_at", cfg))
    parts.append(_arrivals(responses.filter(F.col("qualified") == "yes"), "eligible", "landed_at", cfg))

    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def opened_by_refresh(form_visits: DataFrame, cfg: DashboardConfig, n: int) -> DataFrame:
    """(stage, k, new_value) of the lead form's unique visits as each refresh saw them.

    A capture is the latest of its platform from its own refresh index until the
    next capture's, so it is spread over that index range only.
    """
    captures = form_visits.filter(F.col("form_id") == cfg.form_id)
    order = Window.partitionBy("platform").orderBy("captured_at", "capture_id")
    valid = captures.select(
        first_refresh_at_or_after(F.col("captured_at"), cfg).alias("k_from"),
        F.coalesce(F.lead(first_refresh_at_or_after(F.col("captured_at"), cfg)).over(order) - 1,
                   F.lit(n)).alias("k_to"),
        F.coalesce("unique_visits", F.lit(0)).alias("visits"))
    valid = valid.filter(F.col("k_from") <= F.least(F.col("k_to"), F.lit(n)))
    spread = valid.select(F.explode(F.sequence("k_from", F.least(F.col("k_to"), F.lit(n)))).alias("k"), "visits")
    return spread.groupBy("k").agg(F.sum("visits").cast("long").alias("new_value")).select(
        F.lit("lead_form_opened").alias("stage"), "k", "new_value")


def gate_in_turn(fresh: DataFrame, floor: float = 1, max_drop: float = 0.5, gated: tuple[str, ...] = GATED) -> DataFrame:
    """(stage, k, new_value) with old_value, value and reason: each refresh gated against the output of the one before.

    Stages outside `gated` pass through.  A stage has one row per refresh.
    """
    turns = fresh.groupBy("stage").agg(F.array_sort(F.collect_list(F.struct("k", "new_value"))).alias("turns"))

    def publish(done: Column, turn: Column) -> Column:
        new, old = turn["new_value"], F.try_element_at(done, F.lit(-1))["value"]
        value, reason = gate(new, old, floor, max_drop)
        guarded = F.col("stage").isin(*gated)
        return F.concat(done, F.array(F.struct(
            turn["k"].alias("k"), new.alias("new_value"), old.alias("old_value"),
            F.when(guarded, value).otherwise(new.cast("double")).alias("value"), F.when(guarded, reason).alias("reason"))))

    none = F.expr("cast(array() as array<struct<k:int,new_value:bigint,old_value:double,value:double,reason:string>>)")
    return turns.select("stage", F.inline(F.aggregate("turns", none, publish)))


def replay_funnel(t, cfg: DashboardConfig, floor: float = 1, max_drop: float = 0.5) -> DataFrame:
    """Per daily refresh since launch and funnel row: fresh value, previous output, output and why.

    Counted rows are the funnel's cumulative stages; the seven headline counts
    are gated against the previous refresh's output, the others pass through.
    `not_eligible` is gated completed minus gated eligible, and `social_sign_in`
    is completed registrations minus verified codes, floored at zero.  The
    doctor's verdict is not replayed: which consult a member had reached on a
    past day cannot be rebuilt from final states.
    """
    spark = t.spark
    n = refresh_count(cfg)
    refreshes = F.sequence(F.lit(1), F.lit(n)) if n > 0 else F.expr("cast(array() as array<int>)")
    counted = ("lead_form_completed", "eligible", "account_created", "trial_started", "booked_consult",
               "meeting_done", "in_trial", "cancelled_in_trial", "first_prescription", "app_installed") + tuple(
        step for step, _ in cfg.steps)
    grid = spark.createDataFrame([(s,) for s in counted], "stage string").select(
        "stage", F.explode(refreshes).alias("k"))
    arrivals = qualifying_arrivals(t, cfg).filter(F.col("k") <= n).groupBy("stage", "k").agg(
        F.count(F.lit(1)).alias("arrived"))
    running = Window.partitionBy("stage").orderBy("k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = (grid.join(arrivals, ["stage", "k"], "left")
              .select("stage", "k", F.sum(F.coalesce("arrived", F.lit(0))).over(running).cast("long").alias("new_value")))
    opened_grid = spark.createDataFrame([("lead_form_opened",)], "stage string").select(
        "stage", F.explode(refreshes).alias("k"))
    opened = opened_grid.join(opened_by_refresh(t.form_visits, cfg, n), ["stage", "k"], "left").select(
        "stage", "k", F.coalesce("new_value", F.lit(0)).cast("long").alias("new_value"))
    fresh = counts.unionByName(opened)
    folded = gate_in_turn(fresh, floor, max_drop)

    def pick(stage: str, col: str) -> Column:
        return F.max(F.when(F.col("stage") == stage, F.col(col)))

    wide = folded.groupBy("k").agg(
        *[pick(s, c).alias(f"{s}__{c}") for s in ("lead_form_completed", "eligible", "reg_completed", "otp_verified")
          for c in ("new_value", "old_value", "value")])
    derived = wide.select("k", F.explode(F.array(
        F.struct(F.lit("not_eligible").alias("stage"),
                 (F.col("lead_form_completed__new_value") - F.col("eligible__new_value")).alias("new_value"),
                 (F.col("lead_form_completed__old_value") - F.col("eligible__old_value")).alias("old_value"),
                 (F.col("lead_form_completed__value") - F.col("eligible__value")).alias("value")),
        F.struct(F.lit("social_sign_in").alias("stage"),
                 F.greatest(F.col("reg_completed__new_value") - F.col("otp_verified__new_value"), F.lit(0))
                 .alias("new_value"),
                 F.greatest(F.col("reg_completed__old_value") - F.col("otp_verified__old_value"), F.lit(0.0))
                 .alias("old_value"),
                 F.greatest(F.col("reg_completed__value") - F.col("otp_verified__value"), F.lit(0.0))
                 .alias("value")))).alias("r")).select(
        "k", "r.stage", F.col("r.new_value").cast("long").alias("new_value"),
        F.col("r.old_value").cast("double").alias("old_value"), F.col("r.value").cast("double").alias("value"),
        F.lit(None).cast("string").alias("reason"))
    renamed = {"reg_started": "registration_started", "otp_sent": "otp_reached"}
    stage = F.col("stage")
    for old_name, new_name in renamed.items():
        stage = F.when(F.col("stage") == old_name, F.lit(new_name)).otherwise(stage)
    out = folded.filter(F.col("stage") != "reg_completed").withColumn("stage", stage).unionByName(derived)
    refreshed = F.timestamp_micros(F.unix_micros(ts_lit(cfg.launch)) + F.col("k").cast("long") * F.lit(MICROS_PER_DAY))
    return out.select(F.col("k").cast("int").alias("k"), refreshed.alias("refreshed_at"), "stage", "new_value",
                      "old_value", "value", "reason")
