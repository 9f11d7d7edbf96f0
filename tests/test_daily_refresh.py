"""Two consecutive refreshes, the second with a broken source."""

from __future__ import annotations

from pyspark.sql import functions as F

from launchlens.config import DashboardConfig
from launchlens.plans import daily
from launchlens.sources.tables import Tables

CFG = DashboardConfig()


def test_refresh_twice_then_with_a_failed_source(spark, sf0001, tmp_path):
    tables = Tables(spark, sf0001)
    store = str(tmp_path / "store")
    first = daily.run_refresh(spark, tables, CFG, store)
    assert first.snapshot_id == 4
    summary = first.summary.first()
    assert summary.failed_sources == 0 and summary.rows > 0

    second = daily.run_refresh(spark, tables, CFG, store)
    again = second.summary.first()
    assert second.snapshot_id == 5 and again.changed is False and again.added == 0

    unreadable = F.when(F.col("event_id").isNotNull(), F.raise_error(F.lit("event export unreadable")))
    broken = tables.replace(product_events=tables.product_events.withColumn("event", unreadable.cast("string")))
    third = daily.run_refresh(spark, broken, CFG, store)
    report = {(r.kind, r.subject) for r in third.report.collect()}
    assert {("source_failed", "steps"), ("source_failed", "opens"), ("source_failed", "web")} <= report
    prev = second.written.filter("block <> 'TREND'").select("block", "metric", "arm", "value")
    now = third.written.filter("block <> 'TREND'").select("block", "metric", "arm", "value")
    assert sorted(prev.collect()) == sorted(now.collect())
    op_prev = second.written.filter("block = 'TREND' and metric = 'op'").select("day", "arm", "value")
    op_now = third.written.filter("block = 'TREND' and metric = 'op'").select("day", "arm", "value")
    assert sorted(op_prev.collect()) == sorted(op_now.collect())


def test_no_sources_requested_is_an_empty_result(spark, sf0001):
    from launchlens.plans.headline import Sources

    sources, failures = Sources.isolated(Tables(spark, sf0001), CFG, only=())
    assert failures == [] and sources.cohort is None and sources.trend is None
