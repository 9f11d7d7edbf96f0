"""Checks and views over the published snapshot.

The required keys below are the dashboard's contract with its page: every one
must be present exactly once in the newest version, arm 'n'.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchlens.operators.combine import stack_and_sum
from launchlens.sources.snapshots import KEY, key_values, newest_version, previous_version

# Funnel rows of the BF block, in page order.
FUNNEL_STAGES = (
    "lead_form_opened", "lead_form_completed", "eligible", "not_eligible",
    "registration_started", "otp_reached", "otp_verified", "social_sign_in",
    "name_started", "name_completed", "account_created", "trial_started",
    "in_trial", "cancelled_in_trial", "booked_consult", "meeting_done",
    "qualified_by_doctor", "first_prescription", "app_installed",
)
# Started/finished pairs of the STEPX block.
STEP_PAIRS = ("quiz", "registration", "otp", "name")
STEP_METRICS = tuple(f"{s}_{side}" for s in STEP_PAIRS for side in ("started", "finished"))
# Headline rates of the VERDICT block.
RATES = ("form", "activation", "booking", "app")

REQUIRED_KEYS = (
    [("BF", m) for m in FUNNEL_STAGES]
    + [("STEPX", m) for m in STEP_METRICS]
    + [("VERDICT", m) for m in RATES]
)


def contract_check(snapshot: DataFrame) -> DataFrame:
    """Per required key: rows found in the newest version (arm 'n', no day) and whether exactly one."""
    spark = snapshot.sparkSession
    required = spark.createDataFrame(REQUIRED_KEYS, "block string, metric string")
    found = (newest_version(snapshot)
             .filter((F.col("arm") == "n") & F.col("day").isNull())
             .join(F.broadcast(required), ["block", "metric"], "left_semi")
             .groupBy("block", "metric").agg(F.count(F.lit(1)).alias("found")))
    out = required.join(found, ["block", "metric"], "left").select(
        "block", "metric", F.coalesce(F.col("found"), F.lit(0)).cast("long").alias("found"))
    return out.withColumn("ok", F.col("found") == 1)


def _rows(version: DataFrame) -> DataFrame:
    return version.select(*KEY, "value")


def detect_changes(snapshot: DataFrame) -> DataFrame:
    """One row: rows added and removed between the two newest versions (multisets), and whether any."""
    return compare_versions(newest_version(snapshot), previous_version(snapshot))


def compare_versions(newer: DataFrame, older: DataFrame) -> DataFrame:
    """One row: rows of `newer` that `older` lacks, the reverse, and whether there are any."""
    new, old = _rows(newer), _rows(older)
    added = new.exceptAll(old).agg(F.count(F.lit(1)).alias("added"))
    removed = old.exceptAll(new).agg(F.count(F.lit(1)).alias("removed"))
    both = stack_and_sum([added, removed], [], ["added", "removed"])
    return both.select(((F.col("added") + F.col("removed")) > 0).alias("changed"), "added", "removed")


def snapshot_changes(snapshot: DataFrame) -> DataFrame:
    """Keys whose value differs between the two newest versions, with both values."""
    new = key_values(newest_version(snapshot)).select(
        *[F.col(k).alias(f"n_{k}") for k in KEY], F.col("value").alias("new_value"))
    old = key_values(previous_version(snapshot)).select(
        *[F.col(k).alias(f"o_{k}") for k in KEY], F.col("value").alias("old_value"))
    cond = None
    for k in KEY:
        c = F.col(f"n_{k}").eqNullSafe(F.col(f"o_{k}"))
        cond = c if cond is None else cond & c
    joined = new.join(old, cond, "full")
    out = joined.select(*[F.coalesce(f"n_{k}", f"o_{k}").alias(k) for k in KEY], "old_value", "new_value")
    return out.filter(~F.col("old_value").eqNullSafe(F.col("new_value")))


def trend_range_sums(snapshot: DataFrame, start: dt.date) -> DataFrame:
    """Per (arm, metric) of the newest TREND block: total of values on days from `start` on."""
    trend = key_values(newest_version(snapshot).filter(F.col("block") == "TREND"))
    return trend.groupBy("arm", "metric").agg(
        F.coalesce(F.sum(F.when(F.col("day") >= F.lit(start), F.col("value"))), F.lit(0.0))
        .cast("double").alias("total"))


def block_payloads(snapshot: DataFrame) -> DataFrame:
    """Per block of the newest version: a JSON array with one object per key.

    Objects hold metric, arm and value, plus day as YYYY-MM-DD in TREND.  A
    block is bounded by the dashboard's keys (metrics times days), not by data.
    """
    rows = key_values(newest_version(snapshot))
    item = F.struct("metric", "arm", "value", F.date_format("day", "yyyy-MM-dd").alias("day"))
    return rows.groupBy("block").agg(
        F.to_json(F.sort_array(F.collect_list(item))).alias("payload"))
