"""What single people do: their path through the flow in order, and the accounts they hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from launchlens.config import DashboardConfig
from launchlens.functions.columns import MICROS_PER_DAY, email_key
from launchlens.operators.components import components
from launchlens.operators.segmentation import select_events
from launchlens.plans.events import flow_only
from launchlens.plans.population import attended

PATH = ("form_viewed", "registration_started", "name_started", "name_completed", "trial_started", "meeting_done")


def ordered_funnel(users: DataFrame, subscriptions: DataFrame, meetings: DataFrame, events: DataFrame,
                   cfg: DashboardConfig, days: int = 30) -> DataFrame:
    """Per step of `PATH`, the users who took it and all earlier ones in order, within `days` of the first.

    Each row carries the latest first step from which it can be reached in order:
    an earlier one never allows more.  That is a running maximum, so users and
    emails with very many rows are read as a stream and never paired with each other.
    """
    names = dict(cfg.steps)
    step = F.create_map(*[F.lit(x) for name in cfg.lead_form_views for x in (name, 1)],
                        *[F.lit(x) for k, s in enumerate(("reg_started", "name_started", "name_completed"), 2)
                          for x in (names[s], k)])[F.col("event")]
    wanted = [*cfg.lead_form_views, *(names[s] for s in ("reg_started", "name_started", "name_completed"))]
    taken = select_events(events, wanted, cfg.launch_day, cfg.as_of_day, flow_only(cfg))
    trials = subscriptions.where("trial_end_at is not null").select("user_id", F.lit(5), "created_at")
    rows = (taken.select("user_id", step.alias("step"), "ts").union(trials)
            .where("user_id is not null and ts is not null").distinct())

    def in_time(t: str) -> Column:
        return F.unix_micros(t) - F.unix_micros("start") <= days * MICROS_PER_DAY

    before = Window.partitionBy("user_id").orderBy("ts", "step").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("start", F.when(F.col("step") == 1, F.col("ts")))
    for k in range(2, 6):
        latest = F.max(F.when(F.col("step") == k - 1, F.col("start"))).over(before)
        rows = rows.withColumn("start", F.when(F.col("step") == k, latest).otherwise(F.col("start")))
    rows = rows.where(in_time("ts"))

    # A trial leads to a consult if the next one on the account's email comes in time.
    consults = meetings.where(attended(cfg.as_of) & F.col("user_email").isNotNull()).select(
        email_key("user_email").alias("email"), F.col("time").alias("ts"), F.lit(None).cast("bigint").alias("user_id"),
        F.lit(None).cast("timestamp").alias("start"), F.lit(True).alias("consult"))
    started = (rows.where("step = 5").join(users.select(F.col("id").alias("user_id"), email_key("email").alias("email")), "user_id")
               .where("email is not null").select("email", "ts", "user_id", "start", F.lit(False).alias("consult")))
    after = (Window.partitionBy("email").orderBy(F.desc("ts"), F.desc("consult"))
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    seen = (consults.distinct().union(started).withColumn("next", F.min(F.when(F.col("consult"), F.col("ts"))).over(after))
            .where(~F.col("consult") & in_time("next")).select("user_id", F.lit(6).alias("step")))

    furthest = rows.select("user_id", "step").union(seen).groupBy("user_id").agg(F.max("step").alias("step"))
    counts = furthest.agg(*[F.count_if(F.col("step") >= k).alias(s) for k, s in enumerate(PATH, 1)])
    first = F.col(PATH[0])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(k).alias("position"), F.lit(s).alias("step"), F.col(s).alias("users"),
                 F.when(first > 0, 100 * F.col(s) / first).alias("pct")) for k, s in enumerate(PATH, 1)])))


def linked_accounts(users: DataFrame, subscriptions: DataFrame, device_tokens: DataFrame) -> DataFrame:
    """Per account: the least id among its person's accounts, their number, and the free trials on them.

    Accounts that share an email (in any case, without outer spaces) or a device
    token belong to one person, over any number of steps.  Each mark links its
    accounts to the first of them, so a very common one adds no pairs.
    """
    tokens = device_tokens.select(F.col("user_id").alias("id"), F.lit("device").alias("kind"), F.col("token").alias("mark"))
    marks = (users.select("id", F.lit("email").alias("kind"), F.trim(F.lower("email")).alias("mark"))
             .union(tokens.join(users.select("id"), "id", "left_semi")).where(F.trim("mark") != ""))
    shared = marks.groupBy("kind", "mark").agg(F.min("id").alias("a"), F.max("id").alias("last")).where("a < last")
    groups = components(marks.join(shared, ["kind", "mark"]).select("a", F.col("id").alias("b")))
    trials = (subscriptions.where("trial_end_at is not null and user_id is not null")
              .groupBy(F.col("user_id").alias("id")).agg(F.count(F.lit(1)).alias("own")))
    owned = (users.select("id").join(groups, F.col("id") == F.col("node"), "left")
             .select("id", F.coalesce("component", "id").alias("person_id")))
    people = owned.join(trials, "id", "left").groupBy("person_id").agg(
        F.count(F.lit(1)).alias("accounts"), F.coalesce(F.sum("own"), F.lit(0)).alias("trials"))
    return owned.join(people, "person_id").select("id", "person_id", "accounts", "trials")
