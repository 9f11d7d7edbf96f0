"""Rolling users, incremental days and the log landed by day, against counts made anew."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from launchlens import jobs
from launchlens.operators.segmentation import event_segmentation, select_events
from launchlens.plans import  rolling
from launchlens.sources import landing
from launchlens.sources.tables import Tables
from tests.build import at, table

CFG = jobs.DEFAULT


def close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= (2 if exact < 40 else 0.05 * exact)


def test_rolling_users_are_near_the_exact_numbers(spark, sf001, tmp_path):
    store = str(tmp_path / "sketches")
    got = {(r.series, r.day): (r.users_7, r.users_28) for r in jobs.rolling_users(spark, sf001, store=store).collect()}
    rows = Tables(spark, sf001).product_events.where("user_id is not null")
    names = {"visitors": CFG.site_visit_event} | dict(CFG.steps)
    assert len(got) == len(names) * 105
    users = {}
    for series, event in names.items():
        mine = rows.where(F.col("event") == event)
        if series != "visitors":
            mine = mine.where(F.col("properties")["landing_source"] == CFG.flow)
        users[series] = {(r.day, r.user_id) for r in mine.select(F.to_date("ts").alias("day"), "user_id").distinct().collect()}
    for (series, day), estimates in got.items():
        for length, estimate in zip((7, 28), estimates):
            exact = len({u for d, u in users[series] if 0 <= (day - d).days < length})
            assert close(estimate, exact), (series, day, length, estimate, exact)

    # Any range comes from the stored summaries, also where the same days were added twice.
    start, end = dt.date(2026, 8, 3), dt.date(2026, 9, 20)
    for _ in range(2):
        found = {r.series: r.users for r in rolling.users_between(rolling.day_sketches(spark, store), start, end).collect()}
        assert all(close(n, len({u for d, u in users[s] if start <= d <= end})) for s, n in found.items()) and len(found) == 7
        rolling.add_day_sketches(Tables(spark, sf001).product_events, CFG, dt.date(2026, 9, 1), store)


def test_a_week_of_the_landed_log_reads_seven_partitions(spark, sf0001, tmp_path):
    export = Tables(spark, sf0001).product_events
    landing.load_product_events(export, str(tmp_path / "product_events.parquet"))
    landed = Tables(spark, str(tmp_path)).product_events
    week = dt.date(2026, 9, 7), dt.date(2026, 9, 13)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = select_events(landed, CFG.site_visit_event, *week)._jdf.queryExecution().executedPlan()
        plan.executeCollect()
        assert plan.collectLeaves().head().metrics().apply("numPartitions").value() == 7
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    for name in (CFG.site_visit_event, "web otp verified"):
        assert event_segmentation(landed, name, *week).collect() == event_segmentation(export, name, *week).collect()
    assert jobs.daily_opens(spark, str(tmp_path)).collect() == jobs.daily_opens(spark, sf0001).collect()
