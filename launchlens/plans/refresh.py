"""The guarded refresh: fresh numbers merged into the last published snapshot.

* Owned keys (arm 'n') get fresh values; every other published value, the old
  arm included, is carried unchanged.
* A source that failed produces no fresh values, so its keys keep their last
  published values; a derived value (a rate, a step pair) needs all its inputs.
* Seven cumulative funnel counts pass a sanity gate: a value that collapses
  below the floor or drops by more than `max_drop` is held at its old value.
* The daily trend is merged day by day, inserting zero rows for new days.
* Reconciliation compares the merged daily sums with the funnel totals; it only
  warns.

Everything here works on small aggregates (one row per metric or per day), so
each step is a handful of tiny joins that Spark broadcasts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from launchlens.config import DashboardConfig
from launchlens.operators.calendar import date_spine
from launchlens.functions.columns import percent
from launchlens.plans.headline import (
    COHORT_COLUMNS,
    DOCTOR_CELLS,
    RATE_PARTS,
    STEP_PAIRS,
    Sources,
    funnel_values,
    side_by_side,
)
from launchlens.plans.campaigns import TOTAL_METRICS
from launchlens.plans.published import FUNNEL_STAGES
from launchlens.sources.snapshots import published

# Funnel stages whose fresh value passes the sanity gate.
GATED_STAGES = ("lead_form_opened", "lead_form_completed", "eligible", "account_created",
                "trial_started", "booked_consult", "meeting_done")
# Eligibility buckets published in the QUIZ block, with the completed total.
QUIZ_PUBLISHED = ("eligible", "bmi_lt27", "bmi_2729", "contra", "under18", "pregnant", "completed")
# Daily trend metrics of both arms; acR is carried, never computed.
TREND_ALL = ("op", "web", "ld", "el", "ac", "acR", "tr", "bk", "md", "rx")
# Trend metric -> funnel row it must add up to.
RECONCILE_PAIRS = (("ld", "lead_form_completed"), ("el", "eligible"), ("ac", "account_created"),
                   ("tr", "trial_started"), ("bk", "booked_consult"), ("md", "meeting_done"),
                   ("rx", "first_prescription"))
ARMS = ("n", "o")
NEW_ARM = "n"


def gate(new: Column, old: Column, floor: float = 1, max_drop: float = 0.5) -> tuple[Column, Column]:
    """The published value and the reason it was held (null when not held)."""
    unknown = new.isNull() | old.isNull()
    floored = (new < F.lit(floor)) & (F.lit(floor) <= old)
    dropped = (old > 0) & (new < old * (1 - max_drop))
    value = (F.when(unknown, new.cast("double")).when(floored, old).when(dropped, old)
             .otherwise(new.cast("double")))
    reason = (F.when(unknown, F.lit(None).cast("string")).when(floored, F.lit("floor"))
              .when(dropped, F.lit("drop")))
    return value, reason


def sanity_gate(row: DataFrame, snapshot: DataFrame, floor: float = 1, max_drop: float = 0.5,
                stages: Sequence[str] = GATED_STAGES) -> DataFrame:
    """Per gated stage: fresh value, last published value (arm 'n'), published value and reason."""
    values = funnel_values(row)
    fresh = row.select(F.explode(F.array(*[
        F.struct(F.lit(s).alias("stage"), values[s].cast("long").alias("new_value")) for s in stages
    ])).alias("r")).select("r.*")
    old = (published(snapshot, "BF", NEW_ARM).filter(F.col("metric").isin(list(stages)))
           .select(F.col("metric").alias("stage"), F.col("value").alias("old_value")))
    joined = fresh.join(old, "stage", "left")
    value, reason = gate(F.col("new_value"), F.col("old_value"), floor, max_drop)
    return joined.select("stage", "new_value", "old_value", value.alias("value"), reason.alias("reason"))


def _gated_columns(gated: DataFrame) -> DataFrame:
    return gated.groupBy().pivot("stage", list(GATED_STAGES)).agg(F.first("value")).select(
        *[F.col(s).alias(f"g_{s}") for s in GATED_STAGES])


def owned_values(spark: SparkSession, row: DataFrame, gated: DataFrame, s: Sources) -> DataFrame:
    """Fresh (block, metric, value) rows of every key the refresh owns; nulls mean 'not fresh'.

    All keys are expressions over one wide row (headline numbers plus gated
    values), exploded once, so the row is computed a single time.
    """
    wide = side_by_side([row, _gated_columns(gated)], list(row.columns) + [f"g_{x}" for x in GATED_STAGES])
    c = F.col
    items: list[tuple[str, str, Column]] = []
    items += [("SESS", m, c(f"sess_{m}")) for m in COHORT_COLUMNS]
    items += [("SESS", m, c(m)) for m in DOCTOR_CELLS]
    values = funnel_values(wide)
    for stage in FUNNEL_STAGES:
        v = c(f"g_{stage}") if stage in GATED_STAGES else values[stage]
        if stage == "not_eligible":
            v = c("g_lead_form_completed") - c("g_eligible")
        items.append(("BF", stage, v))
    for step, started, finished in STEP_PAIRS:
        both = c(started).isNotNull() & c(finished).isNotNull()  # the sides of a pair may come from two sources
        items += [("STEPX", f"{step}_started", F.when(both, c(started))), ("STEPX", f"{step}_finished", F.when(both, c(finished)))]
    for rate, numerator, denominator in RATE_PARTS:
        items.append(("VERDICT", rate, percent(numerator, denominator)))
    items += [("QUIZ", m, c(m)) for m in QUIZ_PUBLISHED]
    out = wide.select(F.explode(F.array(*[
        F.struct(F.lit(b).alias("block"), F.lit(m).alias("metric"), v.cast("double").alias("value"))
        for b, m, v in items])).alias("r")).select("r.*")
    if s.emails is not None:
        emails = s.emails.select(F.explode(F.array(*[
            F.struct(F.lit("EMAIL").alias("block"),
                     F.concat(F.col("id").cast("string"), F.lit(f".{m}")).alias("metric"),
                     F.col(m).cast("double").alias("value")) for m in TOTAL_METRICS])).alias("r")).select("r.*")
        out = out.unionByName(emails)
    return out.filter(F.col("value").isNotNull()).withColumn("arm", F.lit(NEW_ARM))


def refresh_owned(spark: SparkSession, row: DataFrame, gated: DataFrame, s: Sources,
                  snapshot: DataFrame, with_origin: bool = False) -> DataFrame:
    """The refreshed non-trend blocks: fresh owned values over the newest published ones."""
    old = published(snapshot).filter(F.col("block") != "TREND").select(
        "block", "metric", "arm", F.col("value").alias("old"))
    fresh = owned_values(spark, row, gated, s).withColumnRenamed("value", "fresh")
    joined = old.join(fresh, ["block", "metric", "arm"], "full")
    cols = ["block", "metric", "arm", F.coalesce("fresh", "old").alias("value")]
    if with_origin:
        cols.append(F.when(F.col("fresh").isNotNull(), F.lit("fresh")).otherwise(F.lit("carried")).alias("origin"))
    return joined.select(*cols)


def _feed(df: DataFrame | None, metric: str, column: str, zeros_are_rows: bool = True) -> tuple[DataFrame, DataFrame] | None:
    if df is None:
        return None
    rows = df.select("day", F.lit(metric).alias("metric"), F.col(column).cast("double").alias("value"))
    found = F.count(F.lit(1)) if zeros_are_rows else F.count_if(F.col(column) > 0)
    status = df.agg((found > 0).alias("has_rows")).select(F.lit(metric).alias("metric"), "has_rows")
    return rows, status


def trend_updates(spark: SparkSession, s: Sources, cfg: DashboardConfig) -> DataFrame:
    """Fresh (day, metric, value) of arm 'n' for every day from launch to the refresh date.

    A feed without rows updates nothing.  The event feeds have a row for every quiet
    day too, so they count as without rows when all days are zero: an event export
    that arrives empty must not wipe the published history.  So does the eligible
    feed when no day has an eligible response.
    """
    days = date_spine(spark, cfg.launch_day, cfg.as_of_day)
    feeds = [_feed(s.opens, "op", "opens", False), _feed(s.web, "web", "visitors", False)]
    if s.quiz_daily is not None:
        daily = days.join(s.quiz_daily, "day", "left").select(
            "day", F.coalesce("completed", F.lit(0)).alias("completed"),
            F.coalesce("eligible", F.lit(0)).alias("eligible"))
        ld = daily.select("day", F.lit("ld").alias("metric"), F.col("completed").cast("double").alias("value"))
        el = daily.select("day", F.lit("el").alias("metric"), F.col("eligible").cast("double").alias("value"))
        st = s.quiz_daily.agg(
            (F.count(F.lit(1)) > 0).alias("ld"), F.coalesce(F.max(F.col("eligible") > 0), F.lit(False)).alias("el"))
        feeds.append((ld, st.select(F.lit("ld").alias("metric"), F.col("ld").alias("has_rows"))))
        feeds.append((el, st.select(F.lit("el").alias("metric"), F.col("el").alias("has_rows"))))
    if s.trend is not None:
        for m in ("ac", "tr", "bk", "md", "rx"):
            feeds.append(_feed(s.trend, m, m))
    feeds = [f for f in feeds if f is not None]
    if not feeds:
        return spark.createDataFrame([], "day date, metric string, value double")
    rows, status = feeds[0]
    for r, st in feeds[1:]:
        rows, status = rows.unionByName(r), status.unionByName(st)
    rows = rows.join(days, "day", "left_semi")
    return rows.join(F.broadcast(status.filter("has_rows")), "metric", "left_semi")


def merge_trend(spark: SparkSession, s: Sources, snapshot: DataFrame, cfg: DashboardConfig,
                with_origin: bool = False) -> DataFrame:
    """The published two-arm trend with new days inserted and fresh arm-'n' values applied."""
    old = published(snapshot, "TREND").select("day", "arm", "metric", "value", F.lit("carried").alias("origin"))
    days = date_spine(spark, cfg.launch_day, cfg.as_of_day)
    new_days = days.join(old.select("day").distinct(), "day", "left_anti")
    blank = new_days.select(
        "day", F.explode(F.array(*[F.lit(a) for a in ARMS])).alias("arm"),
    ).select("day", "arm", F.explode(F.array(*[F.lit(m) for m in TREND_ALL])).alias("metric"),
             F.lit(0.0).alias("value"), F.lit("fresh").alias("origin"))
    base = old.unionByName(blank).withColumnRenamed("value", "old")
    fresh = trend_updates(spark, s, cfg).select("day", F.lit(NEW_ARM).alias("arm"), "metric",
                                                F.col("value").alias("fresh"))
    merged = base.join(fresh, ["day", "arm", "metric"], "full")
    out = merged.select("day", "arm", "metric", F.coalesce("fresh", "old").alias("value"),
                        F.when(F.col("fresh").isNotNull(), "fresh").otherwise(F.col("origin")).alias("origin"))
    return out if with_origin else out.drop("origin")


def mixed_refresh(spark: SparkSession, row: DataFrame, s: Sources, snapshot: DataFrame, cfg: DashboardConfig) -> DataFrame:
    """All blocks and the trend when some of `s` failed, each value marked fresh or carried.

    A value held by the sanity gate counts as carried.  The verdict cells of the
    session block are always there: without a published value they are 0.
    """
    gated = sanity_gate(row, snapshot)
    held = gated.filter(F.col("reason").isNotNull()).select(
        F.lit("BF").alias("block"), F.col("stage").alias("metric"), F.lit(NEW_ARM).alias("arm"), F.lit(True).alias("held"))
    blocks = refresh_owned(spark, row, gated, s, snapshot, with_origin=True)
    cells = spark.createDataFrame([("SESS", m, NEW_ARM) for m in DOCTOR_CELLS], "block string, metric string, arm string")
    missing = cells.join(blocks, ["block", "metric", "arm"], "left_anti").withColumns(
        {"value": F.lit(0.0), "origin": F.lit("fresh")})
    blocks = (blocks.unionByName(missing).join(F.broadcast(held), ["block", "metric", "arm"], "left")
              .withColumn("origin", F.when(F.col("held"), "carried").otherwise(F.col("origin"))))
    trend = merge_trend(spark, s, snapshot, cfg, with_origin=True).withColumn("block", F.lit("TREND"))
    columns = ["block", "metric", "arm", "day", "value", "origin"]
    return blocks.withColumn("day", F.lit(None).cast("date")).select(columns).unionByName(trend.select(columns))


def reconcile_totals(trend_rows: DataFrame, owned: DataFrame, cfg: DashboardConfig,
                     min_gap: float = 2, share: float = 0.02) -> DataFrame:
    """Per paired metric: merged daily sum since launch against the funnel total, and a warning flag."""
    spark = trend_rows.sparkSession
    pairs = spark.createDataFrame(list(RECONCILE_PAIRS), "metric string, stage string")
    sums = (trend_rows.filter((F.col("arm") == NEW_ARM) & (F.col("day") >= F.lit(cfg.launch_day)))
            .groupBy("metric").agg(F.sum("value").alias("daily_sum")))
    totals = owned.filter((F.col("block") == "BF") & (F.col("arm") == NEW_ARM)).select(
        F.col("metric").alias("stage"), F.col("value").alias("total"))
    joined = pairs.join(totals, "stage").join(sums, "metric", "left")
    daily_sum = F.coalesce(F.col("daily_sum"), F.lit(0.0)).cast("double")
    warn = F.abs(daily_sum - F.col("total")) > F.greatest(F.lit(float(min_gap)), F.col("total") * share)
    return joined.filter(F.col("total").isNotNull()).select(
        "metric", daily_sum.alias("daily_sum"), F.col("total").cast("double"), warn.alias("warn"))


def refresh_report(spark: SparkSession, failures: Sequence[tuple[str, str]], gated: DataFrame,
                   reconciled: DataFrame) -> DataFrame:
    """One list of findings: failed sources, held gate values and reconciliation warnings."""
    schema = "kind string, subject string, detail string, expected double, observed double"
    failed = spark.createDataFrame(
        [("source_failed", name, why, None, None) for name, why in failures], schema)
    held = gated.filter(F.col("reason").isNotNull()).select(
        F.lit("gate_held").alias("kind"), F.col("stage").alias("subject"),
        F.concat(F.lit("kept last value ("), F.col("reason"), F.lit(")")).alias("detail"),
        F.col("old_value").cast("double").alias("expected"), F.col("new_value").cast("double").alias("observed"))
    missed = reconciled.filter(F.col("warn")).select(
        F.lit("reconcile_miss").alias("kind"), F.col("metric").alias("subject"),
        F.lit("daily sum differs from funnel total").alias("detail"),
        F.col("total").alias("expected"), F.col("daily_sum").alias("observed"))
    return failed.unionByName(held).unionByName(missed)


def snapshot_rows(owned: DataFrame, trend_rows: DataFrame) -> DataFrame:
    """The rows of a new version: the non-trend blocks (no day) and the TREND block."""
    blocks = owned.select("block", "metric", "arm", F.lit(None).cast("date").alias("day"), "value")
    trend = trend_rows.select(F.lit("TREND").alias("block"), "metric", "arm", "day", "value")
    return blocks.unionByName(trend)
