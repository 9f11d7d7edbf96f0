"""Sanity gate, trend merge, reconciliation and snapshot checks on hand-built values."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from launchlens.config import DashboardConfig
from launchlens.plans import headline, published, refresh
from launchlens.plans.headline import Sources
from launchlens.sources.snapshots import SnapshotStore, latest_snapshot
from launchlens.sources.tables import Tables
from tests.build import at, table

CFG = DashboardConfig()


@pytest.mark.parametrize("old,new,value,reason", [
    (100.0, 0, 100.0, "floor"), (100.0, 49, 100.0, "drop"), (100.0, 50, 50.0, None),
    (0.0, 0, 0.0, None), (None, 7, 7.0, None), (100.0, None, None, None), (10.0, 500, 500.0, None),
])
def test_gate(spark, old, new, value, reason):
    df = spark.createDataFrame([(new, old)], "new long, old double")
    v, r = refresh.gate(F.col("new"), F.col("old"))
    got = df.select(v, r).first()
    assert (got[0], got[1]) == (value, reason)


def snap(rows):
    out = []
    for sid, block, metric, arm, day, value in rows:
        out.append({"snapshot_id": sid, "refreshed_at": at("2026-10-0%d" % sid), "block": block,
                    "metric": metric, "arm": arm, "day": dt.date.fromisoformat(day) if day else None,
                    "value": value})
    return out


def test_contract_check_counts_missing_and_repeated_keys(spark):
    rows = [(2, "BF", s, "n", None, 1.0) for s in published.FUNNEL_STAGES if s != "eligible"]
    rows += [(2, "BF", "in_trial", "n", None, 1.0), (1, "BF", "eligible", "n", None, 1.0)]
    rows += [(2, "STEPX", m, "n", None, 1.0) for m in published.STEP_METRICS]
    rows += [(2, "VERDICT", m, "n", None, 1.0) for m in published.RATES]
    got = {(r.block, r.metric): (r.found, r.ok)
           for r in published.contract_check(table(spark, "dashboard_snapshot", snap(rows))).collect()}
    assert len(got) == 31
    assert got[("BF", "eligible")] == (0, False) and got[("BF", "in_trial")] == (2, False)
    assert got[("VERDICT", "app")] == (1, True)


def test_detect_changes_ignores_the_stamp(spark):
    rows = [(1, "BF", "x", "n", None, 1.0), (2, "BF", "x", "n", None, 1.0),
            (1, "TREND", "op", "n", "2026-08-01", 3.0), (2, "TREND", "op", "n", "2026-08-01", 3.0)]
    out = published.detect_changes(table(spark, "dashboard_snapshot", snap(rows))).first()
    assert (out.changed, out.added, out.removed) == (False, 0, 0)
    rows.append((2, "BF", "x", "n", None, 1.0))
    out = published.detect_changes(table(spark, "dashboard_snapshot", snap(rows))).first()
    assert (out.changed, out.added, out.removed) == (True, 1, 0)
    single = published.detect_changes(table(spark, "dashboard_snapshot", snap(rows[:1]))).first()
    assert (single.changed, single.added) == (True, 1)


def test_reconcile_thresholds(spark):
    trend_rows = spark.createDataFrame(
        [(dt.date(2026, 8, 1), "n", m, s) for m, s in (("ld", 52.0), ("el", 53.0), ("ac", 1020.0), ("tr", 1021.0))]
        + [(dt.date(2026, 7, 1), "n", "ld", 500.0)],
        "day date, arm string, metric string, value double")
    owned = spark.createDataFrame(
        [("BF", s, "n", t) for s, t in (("lead_form_completed", 50.0), ("eligible", 50.0),
                                         ("account_created", 1000.0), ("trial_started", 1000.0))],
        "block string, metric string, arm string, value double")
    got = {r.metric: r.warn for r in refresh.reconcile_totals(trend_rows, owned, CFG).collect()}
    assert got == {"ld": False, "el": True, "ac": False, "tr": True}


def _day_feed(spark, name, values):
    return spark.createDataFrame([(dt.date.fromisoformat(d), v) for d, v in values], f"day date, {name} long")


def test_merge_trend_feed_rules(spark):
    short = DashboardConfig(as_of="2026-07-22T00:00:00Z")
    old = [(1, "TREND", m, a, d, 9.0) for d in ("2026-07-19", "2026-07-20") for a in ("n", "o")
           for m in refresh.TREND_ALL]
    snapshot = table(spark, "dashboard_snapshot", snap(old))
    opens = _day_feed(spark, "opens", [("2026-07-20", 4)])
    quiz_daily = spark.createDataFrame([(dt.date(2026, 7, 21), 2, 0)], "day date, completed long, eligible long")
    sources = Sources(opens=opens, quiz_daily=quiz_daily)
    got = {(r.day.isoformat(), r.arm, r.metric): r.value
           for r in refresh.merge_trend(spark, sources, snapshot, short).collect()}
    assert got[("2026-07-20", "n", "op")] == 4.0
    assert got[("2026-07-21", "n", "op")] == 0.0 and got[("2026-07-22", "n", "op")] == 0.0
    assert got[("2026-07-20", "n", "ld")] == 0.0 and got[("2026-07-21", "n", "ld")] == 2.0
    assert got[("2026-07-20", "n", "el")] == 9.0
    assert got[("2026-07-20", "n", "web")] == 9.0
    assert got[("2026-07-20", "n", "acR")] == 9.0 and got[("2026-07-20", "o", "op")] == 9.0
    assert got[("2026-07-19", "n", "op")] == 9.0
    assert got[("2026-07-22", "o", "ac")] == 0.0
    assert len(got) == 4 * 2 * len(refresh.TREND_ALL)


def test_store_publishes_versions_beside_the_history(spark, tmp_path):
    history = table(spark, "dashboard_snapshot", snap([(3, "BF", "x", "n", None, 1.0)]))
    store = SnapshotStore(spark, str(tmp_path / "store"), history)
    rows = spark.createDataFrame([("BF", "x", "n", None, 2.0)], "block string, metric string, arm string, day date, value double")
    assert store.publish(rows, at("2026-11-01")) == 4
    assert store.publish(rows.withColumn("value", F.lit(3.0)), at("2026-11-02")) == 5
    latest = latest_snapshot(store.published()).collect()
    assert [(r.snapshot_id, r.value) for r in latest] == [(5, 3.0)]
    assert store.published().filter("snapshot_id = 3").count() == 1


def test_uncommitted_version_is_invisible_and_rewritten(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path / "store"))
    rows = spark.createDataFrame([("BF", "x", "n", None, 2.0)], "block string, metric string, arm string, day date, value double")
    assert store.publish(rows, at("2026-11-01")) == 1
    partial = rows.select(F.lit(at("2026-11-02")).alias("refreshed_at"), "block", "metric", "arm", "day",
                          F.lit(99.0).alias("value"))
    partial.write.parquet(str(tmp_path / "store" / "versions" / "attempt=stopped"))
    assert [r.snapshot_id for r in store.published().select("snapshot_id").distinct().collect()] == [1]
    assert store.publish(rows.withColumn("value", F.lit(5.0)), at("2026-11-02")) == 2
    assert sorted((r.snapshot_id, r.value) for r in store.published().collect()) == [(1, 2.0), (2, 5.0)]


def test_publishers_at_the_same_time_get_a_version_each(spark, tmp_path):
    history = table(spark, "dashboard_snapshot", snap([(3, "BF", "x", "n", None, 1.0)]))
    path = str(tmp_path / "store")

    def publish(number: int) -> int:
        rows = spark.range(number).select(F.lit("BF").alias("block"), F.col("id").cast("string").alias("metric"),
                                          F.lit("n").alias("arm"), F.lit(None).cast("date").alias("day"), F.lit(number).alias("value"))
        return SnapshotStore(spark, path, history).publish(rows, at("2026-11-01"))

    with ThreadPoolExecutor(max_workers=12) as pool:
        ids = dict(zip(range(1, 13), pool.map(publish, range(1, 13))))
    assert sorted(ids.values()) == list(range(4, 16))
    found = SnapshotStore(spark, path, history).published().groupBy("snapshot_id").agg(F.count("*").alias("n"), F.sum("value").alias("total"))
    got = {r.snapshot_id: (r.n, r.total) for r in found.collect()}
    assert got == {3: (1, 1.0)} | {ids[k]: (k, float(k * k)) for k in ids}


def test_an_empty_event_export_changes_no_published_day(spark, sf0001):
    tables = Tables(spark, sf0001)
    events = table(spark, "product_events", [])
    found = {}
    for name, t in (("before", None), ("after", tables.replace(product_events=events))):
        sources = Sources() if t is None else Sources.isolated(t, CFG, ("opens", "web"))[0]
        rows = refresh.merge_trend(spark, sources, tables.dashboard_snapshot, CFG).where("metric in ('op', 'web')")
        found[name] = sorted(map(tuple, rows.collect()))
    assert found["after"] == found["before"] and any(value for *_, value in found["after"])


@pytest.mark.parametrize("missing", ["steps", "funnel"])
def test_a_pair_of_steps_needs_both_its_sources(spark, sf0001, missing):
    tables = Tables(spark, sf0001)
    sources, _ = Sources.isolated(tables, CFG, [n for n in ("steps", "funnel") if n != missing])
    rows = refresh.mixed_refresh(spark, headline.headline_row(spark, sources, CFG), sources, tables.dashboard_snapshot, CFG)
    origin = {r.metric: r.origin for r in rows.where("block = 'STEPX' and arm = 'n'").collect()}
    assert {origin["registration_started"], origin["registration_finished"]} == {"carried"}
    assert origin["otp_started"] == ("carried" if missing == "steps" else "fresh")


def test_sources_that_share_a_read_equal_those_built_alone(spark, sf0001):
    tables = Tables(spark, sf0001)
    names = ("cohort", "doctor", "steps", "opens", "web")
    shared, failures = Sources.isolated(tables, CFG, names)
    alone = Sources.lazy(tables, CFG, names)
    assert failures == []
    for name in names:
        assert sorted(getattr(shared, name).collect()) == sorted(getattr(alone, name).collect()), name
