"""Source rows that the refresh's exact rules pass over in silence.

The refresh compares names exactly, follows ids and needs times.  Each rule here
finds the rows that are lost to that, so that the source can be repaired.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchlens.config import DashboardConfig
from launchlens.plans.forms import flatten_responses
from launchlens.sources.tables import Tables


def misspelt(value: Column, expected: list[str]) -> Column:
    """Equal to an expected value but for case and outer spaces."""
    same = F.trim(F.lower(value)).isin([e.lower().strip() for e in expected]) & ~value.isin(expected)
    return F.coalesce(same, F.lit(False))


def missed_rows(t: Tables, cfg: DashboardConfig) -> dict[tuple[str, str], DataFrame]:
    """Every (table, rule) with the table's rows, each once, and whether the rule finds them: `missed`."""
    mark = lambda df, found: df.withColumn("missed", F.coalesce(found, F.lit(False)))
    names = [*cfg.lead_form_views, cfg.site_visit_event, *(e for _, e in cfg.steps)]
    responses = flatten_responses(t.form_responses)
    found = {
        ("users", "spelling"): mark(t.users, misspelt(F.col("landing_source"), [cfg.flow])),
        ("meetings", "spelling"): mark(t.meetings, misspelt(F.col("state"), ["scheduled"])),
        ("product_events", "spelling"): mark(t.product_events.dropDuplicates(["event_id"]), misspelt(F.col("event"), names)),
        ("form_responses", "spelling"): mark(responses, misspelt(F.col("qualified"), ["yes"])),
        ("users", "no_time"): mark(t.users, F.col("created_at").isNull()),
        ("meetings", "no_time"): mark(t.meetings, F.col("time").isNull()),
        ("form_responses", "no_time"): mark(responses, F.col("submitted_at").isNull())}
    ids = t.users.select(F.col("id").alias("known")).distinct()
    for table, key in (("subscriptions", "user_id"), ("prescriptions", "patient_id"), ("device_tokens", "user_id"), ("health_profiles", "user_id")):
        found[table, "no_account"] = t[table].join(ids, F.col(key) == F.col("known"), "left").withColumn("missed", F.col("known").isNull()).drop("known")
    emails = t.users.select(F.lower("email").alias("known")).distinct()
    found["meetings", "no_account"] = t.meetings.join(emails, F.lower("user_email") == F.col("known"), "left").withColumn(
        "missed", F.col("known").isNull() & F.col("user_email").isNotNull()).drop("known")
    campaigns = t.campaign_catalog.select(F.col("id").alias("known")).distinct()
    found["campaign_series", "not_in_catalog"] = t.campaign_series.join(campaigns, F.col("campaign_id") == F.col("known"), "left").withColumn(
        "missed", F.col("known").isNull()).drop("known")
    return found


def audit_sources(t: Tables, cfg: DashboardConfig, folder: str) -> DataFrame:
    """Per table and rule, its rows and those missed; the missed rows are written to `folder` as JSON beside their rule."""
    rules = missed_rows(t, cfg)
    name = lambda df, key: df.withColumns({"table": F.lit(key[0]), "rule": F.lit(key[1])})
    lost = [name(df.where("missed").drop("missed").select(F.to_json(F.struct("*")).alias("row")), key) for key, df in rules.items()]
    reduce(DataFrame.unionByName, lost).write.partitionBy("table", "rule").parquet(folder)
    counts = [name(df.agg(F.count(F.lit(1)).alias("row_count"), F.count_if("missed").alias("missed")), key) for key, df in rules.items()]
    return reduce(DataFrame.unionByName, counts).select("table", "rule", "row_count", "missed")
