"""The whole published history, block by block, as each daily refresh since launch saw it.

`launchlens.plans.replay` gives the funnel.  Step pairs and rates follow from the
funnel's fresh counts.  Quiz buckets, the daily trend and campaign totals are rebuilt
from when their rows arrived: what is counted comes into view with one refresh and
stays, so a running sum over the refreshes gives all of them at once.

Subscriptions and health profiles keep their latest state only.  What a past
refresh would have read from them is not guessed: those metrics have no value, and
the reason says so.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from launchlens.config import DashboardConfig
from launchlens.functions.columns import MICROS_PER_DAY, email_key, percent, ts_lit, utc_date
from launchlens.plans import headline
from launchlens.plans.campaigns import PULL_ORDER, TOTAL_METRICS, pull_totals
from launchlens.plans.forms import classified_responses
from launchlens.plans.incremental import daily_facts
from launchlens.plans.population import cohort_accounts
from launchlens.plans.refresh import QUIZ_PUBLISHED
from launchlens.plans.replay import first_refresh, refresh_count, replay_funnel
from launchlens.sources.tables import Tables

COLUMNS = ("k", "refreshed_at", "block", "metric", "day", "new_value", "old_value", "value", "reason")
LATEST_ONLY = "only the latest state is kept"
# Step pairs and rates by the funnel rows that hold their two numbers.
PAIRS = {"quiz": ("lead_form_opened", "lead_form_completed"), "registration": ("registration_started", "account_created"),
         "otp": ("otp_reached", "otp_verified"), "name": ("name_started", "name_completed")}
RATES = {"form": ("lead_form_completed", "lead_form_opened"), "activation": ("trial_started", "eligible"),
         "booking": ("booked_consult", "eligible"), "app": ("app_installed", "eligible")}


def _refreshes(cfg: DashboardConfig) -> Column:
    n = refresh_count(cfg)
    return F.sequence(F.lit(1), F.lit(n)) if n else F.expr("cast(array() as array<int>)")


def _running(arrivals: DataFrame, grid: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, k, value): how many of `arrivals` (keys, k) had come by each refresh of `grid` (keys, k)."""
    counts = arrivals.groupBy(*keys, "k").agg(F.count(F.lit(1)).alias("n")).unionByName(grid.withColumn("n", F.lit(0))).groupBy(
        *keys, "k").agg(F.sum("n").alias("n"))
    past = Window.partitionBy(*keys).orderBy("k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counts.select(*keys, "k", F.sum("n").over(past).cast("double").alias("value"))


def trend_facts(t: Tables, cfg: DashboardConfig) -> DataFrame:
    """(metric, day, counted, seen_at): each thing that the daily trend counts, and since when it was known."""
    accounts = cohort_accounts(t.users, cfg)
    launch = ts_lit(cfg.launch)
    fact = lambda df, metric, day, who, seen: df.select(F.lit(metric).alias("metric"), utc_date(day).alias("day"),
                                                        F.col(who).cast("string").alias("counted"), F.col(seen).alias("seen_at"))
    trials = t.subscriptions.where(F.col("trial_end_at").isNotNull() & (F.col("created_at") >= launch)).select(
        F.col("user_id").alias("id"), F.col("created_at").alias("at"))
    trials = trials.join(accounts.select("id", "created_at"), "id").withColumn("seen", F.greatest("at", "created_at"))
    issued = t.prescriptions.where(F.col("issued_at") >= launch).groupBy(F.col("patient_id").alias("id")).agg(
        F.min("issued_at").alias("at"), F.min(F.greatest("created_at", "issued_at")).alias("landed"))
    issued = issued.join(accounts.select("id", "created_at"), "id").withColumn("seen", F.greatest("landed", "created_at"))

    emails = accounts.groupBy("email_key").agg(F.min("created_at").alias("account_at"))
    held = (F.col("state") == "scheduled") & F.col("user_no_show_at").isNull() & (F.col("time") >= launch)
    consults = t.meetings.where("user_email is not null").groupBy(email_key("user_email").alias("email_key")).agg(
        F.min(F.when(F.col("created_at") >= launch, F.col("created_at"))).alias("booked"),
        F.min(F.when(held, F.struct("time", F.greatest("created_at", "time").alias("seen")))).alias("first"))
    consults = consults.join(emails, "email_key").withColumns({
        "done": F.col("first.time"), "booked_seen": F.greatest("booked", "account_at"), "done_seen": F.greatest("first.seen", "account_at")})
    parts = [daily_facts(t, cfg, cfg.launch_day, cfg.as_of_day).select("metric", "day", "counted", "seen_at"),
             fact(accounts, "ac", "created_at", "id", "created_at"), fact(trials, "tr", "at", "id", "seen"), fact(issued, "rx", "at", "id", "seen"),
             fact(consults.where("booked is not null"), "bk", "booked", "email_key", "booked_seen"),
             fact(consults.where("done is not null"), "md", "done", "email_key", "done_seen")]
    return reduce(DataFrame.unionByName, parts)


def replay_trend(t: Tables, cfg: DashboardConfig) -> DataFrame:
    """(metric, day, k, value): the daily trend of every refresh, from launch to the day before it."""
    first = trend_facts(t, cfg).groupBy("metric", "day", "counted").agg(F.min("seen_at").alias("seen_at"))
    arrivals = first.select("metric", "day", first_refresh(F.col("seen_at"), cfg).alias("k"))
    names = t.spark.createDataFrame([(m,) for m in ("op", "web", "ld", "el", "ac", "tr", "bk", "md", "rx")], "metric string")
    grid = names.select("metric", F.explode(_refreshes(cfg)).alias("k"))
    grid = grid.select("metric", F.explode(F.sequence(F.lit(0), F.col("k") - 1)).alias("since"), "k").select(
        "metric", F.date_add(F.lit(cfg.launch_day), F.col("since")).alias("day"), "k")
    return _running(arrivals.join(grid, ["metric", "day", "k"], "left_semi"), grid, ["metric", "day"])


def replay_quiz(t: Tables, cfg: DashboardConfig) -> DataFrame:
    """(metric, k, value): completed responses and eligibility buckets of every refresh."""
    rows = classified_responses(t.form_responses, cfg, cfg.form_id)
    arrivals = rows.select(F.explode(F.array(F.lit("completed"), "bucket")).alias("metric"), first_refresh(F.col("landed_at"), cfg).alias("k"))
    names = t.spark.createDataFrame([(m,) for m in QUIZ_PUBLISHED], "metric string")
    grid = names.select("metric", F.explode(_refreshes(cfg)).alias("k"))
    return _running(arrivals.join(grid, ["metric", "k"], "left_semi"), grid, ["metric"])


def replay_campaigns(t: Tables, cfg: DashboardConfig) -> DataFrame:
    """('<id>.<count>', k, value): totals of each campaign's newest pull at every refresh, 0 before the first."""
    pulls = pull_totals(t.campaign_series)
    known = F.greatest(first_refresh(F.col("fetched_at"), cfg), F.date_diff("end_day", F.lit(cfg.launch_day)), F.lit(1)).alias("k")
    newest = pulls.groupBy(F.col("campaign_id").alias("id"), known).agg(F.max(F.struct(*PULL_ORDER, *TOTAL_METRICS)).alias("pull"))
    grid = t.campaign_catalog.select("id", F.explode(_refreshes(cfg)).alias("k"))
    past = Window.partitionBy("id").orderBy("k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = grid.join(newest, ["id", "k"], "left").withColumn("pull", F.max("pull").over(past))
    return rows.select("k", F.inline(F.array(*[F.struct(F.concat(F.col("id").cast("string"), F.lit(f".{m}")).alias("metric"), F.coalesce(
        F.col(f"pull.{m}"), F.lit(0)).cast("double").alias("value")) for m in TOTAL_METRICS])))


def replay_history(t: Tables, cfg: DashboardConfig) -> DataFrame:
    """Every metric of the new flow as each daily refresh since launch published it.

    Funnel counts are gated by the refresh before, and have the fresh and the earlier
    value and the reason if held; other blocks have no gate, so their fresh value is
    published.  `day` is set in the trend only.
    """
    funnel = replay_funnel(t, cfg).select("k", F.lit("BF").alias("block"), F.col("stage").alias("metric"), F.col("new_value").cast("double").alias("new_value"),
                                          "old_value", "value", "reason").checkpoint()
    stages = sorted({s for pair in (*PAIRS.values(), *RATES.values()) for s in pair})
    wide = funnel.groupBy("k").pivot("metric", stages).agg(F.first("new_value"))
    cell = lambda block, metric, value: F.struct(F.lit(block).alias("block"), F.lit(metric).alias("metric"), value.cast("double").alias("value"))
    cells = [cell("STEPX", f"{name}_{side}", F.col(c)) for name, pair in PAIRS.items() for side, c in zip(("started", "finished"), pair)]
    cells += [cell("VERDICT", name, percent(a, b)) for name, (a, b) in RATES.items()]
    blocks = [wide.select("k", F.inline(F.array(*cells))), replay_trend(t, cfg).withColumn("block", F.lit("TREND")),
              replay_quiz(t, cfg).withColumn("block", F.lit("QUIZ")), replay_campaigns(t, cfg).withColumn("block", F.lit("EMAIL"))]
    rest = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), blocks).withColumn("new_value", F.col("value"))

    unknown = [("SESS", m) for m in headline.COHORT_COLUMNS + headline.DOCTOR_CELLS] + [("BF", "qualified_by_doctor")]
    lost = t.spark.createDataFrame(unknown, "block string, metric string").select(
        "block", "metric", F.explode(_refreshes(cfg)).alias("k"), F.lit(LATEST_ONLY).alias("reason"))
    every = funnel.unionByName(rest, allowMissingColumns=True).unionByName(lost, allowMissingColumns=True)
    stamp = F.timestamp_micros(F.unix_micros(ts_lit(cfg.launch)) + F.col("k").cast("bigint") * MICROS_PER_DAY)
    return every.withColumn("refreshed_at", stamp).select(*COLUMNS)
