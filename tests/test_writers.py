"""Jobs that write: exported blocks, landed tables and published versions read back as expected."""

from __future__ import annotations

import json
import math

from pyspark.sql import functions as F

from launchlens import jobs
from launchlens.config import DashboardConfig
from launchlens.plans import cohort
from launchlens.sources.schemas import BUSINESS_TABLES
from launchlens.sources.snapshots import latest_snapshot
from launchlens.sources.tables import Tables

CFG = DashboardConfig()


def test_export_blocks_round_trip(spark, sf0001):
    exported = {r.block: json.loads(r.payload) for r in jobs.export_blocks(spark, sf0001).collect()}
    latest = latest_snapshot(Tables(spark, sf0001).dashboard_snapshot).collect()
    expected = {}
    for r in latest:
        item = {"metric": r.metric, "arm": r.arm, "value": r.value}
        if r.block == "TREND":
            item["day"] = r.day.isoformat()
        expected.setdefault(r.block, []).append(item)
    assert set(exported) == set(expected)
    for block, items in expected.items():
        key = lambda i: (i["metric"], i["arm"], i.get("day", ""))
        assert sorted(exported[block], key=key) == sorted(items, key=key)


def test_business_tables_land_unchanged(spark, odd):
    report = {r.table: r for r in jobs.load_business_tables(spark, odd).collect()}
    t = Tables(spark, odd)
    for name in BUSINESS_TABLES:
        assert report[name].row_count == t[name].count()
        assert report[name].null_ids == 0 and report[name].repeated_ids == 0
    emails = t.users.filter(F.col("email").isNotNull()).groupBy(F.lower("email")).agg(
        F.countDistinct("id").alias("n"))
    assert report["users"].shared_emails == emails.filter("n > 1").count() > 0


def test_write_snapshot_publishes_the_next_version(spark, sf0001):
    t = Tables(spark, sf0001)
    written = jobs.write_snapshot(spark, sf0001)
    newest = t.dashboard_snapshot.agg(F.max("snapshot_id")).first()[0]
    ids = {r[0] for r in written.select("snapshot_id").distinct().collect()}
    assert ids == {newest + 1}
    assert written.select("refreshed_at").distinct().first()[0].replace(tzinfo=CFG.as_of.tzinfo) == CFG.as_of
    owned = jobs.refresh_owned(spark, sf0001)
    trend = jobs.merge_trend(spark, sf0001)
    assert written.filter("block <> 'TREND'").count() == owned.count()
    assert written.filter("block = 'TREND'").count() == trend.count()
    assert written.filter("block <> 'TREND' and day is not null").count() == 0


def test_quantiles_land_within_one_percent_of_exact_ranks(spark, sf001):
    t = Tables(spark, sf001)
    members = cohort.trial_cohort_members(t.users, t.subscriptions, t.meetings, CFG, with_first_seen=True)
    hours = sorted(r.h for r in members.filter("seen").select(
        ((F.unix_micros("first_seen_at") - F.unix_micros("subscription_created_at")) / 3.6e9).alias("h")).collect())
    out = jobs.time_to_consult_quantiles(spark, sf001).first()
    assert out.members == len(hours)
    for q, value in ((0.5, out.p50_hours), (0.9, out.p90_hours)):
        exact_rank = math.ceil(q * len(hours))
        ranks = [i + 1 for i, h in enumerate(hours) if abs(h - value) < 1e-9]
        assert ranks and min(abs(r - exact_rank) for r in ranks) <= 0.01 * len(hours)
