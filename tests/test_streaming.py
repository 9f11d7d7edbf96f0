"""Streams survive restarts and replays, and end where a batch run over the same rows ends."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from launchlens import jobs
from launchlens.config import DashboardConfig
from launchlens.plans import events as batch_events
from launchlens.sources.landing import clean_events
from launchlens.sources.schemas import PRODUCT_EVENTS
from launchlens.streaming import ingest
from tests.build import at, table

CFG = DashboardConfig()


def _landing(sample: str, folder: str) -> list[pa.Table]:
    """Split the sample's events into three files; some copies land in a later file, one row is late."""
    events = pq.read_table(os.path.join(sample, "product_events.parquet"))
    n = events.num_rows
    parts = [events.slice(0, n // 3), events.slice(n // 3, n // 3), events.slice(2 * (n // 3))]
    copies = events.slice(0, 25)
    late = events.slice(30, 1).to_pylist()[0]
    # A made-up row that arrives eight days after it happened: past the tolerance.
    late.update(event_id=987654321, received_at=late["ts"] + dt.timedelta(days=8))
    late_table = pa.Table.from_pylist([late], schema=events.schema)
    parts[2] = pa.concat_tables([parts[2], copies, late_table])
    os.makedirs(folder, exist_ok=True)
    return parts


def _run(spark, landing, base, counts):
    q = ingest.start_event_stream(spark, landing, "part-*.parquet", CFG, f"{base}/events",
                                  f"{base}/checkpoint", counts, max_files_per_trigger=1)
    q.awaitTermination()


def test_restart_gives_the_batch_result(spark, sf0001, tmp_path):
    landing, base = str(tmp_path / "landing"), str(tmp_path / "out")
    parts = _landing(sf0001, landing)
    counts = {f"{base}/opens": ingest.daily_opens_count(CFG), f"{base}/visitors": ingest.daily_visitors_count(CFG)}
    pq.write_table(parts[0], os.path.join(landing, "part-0.parquet"))
    pq.write_table(parts[1], os.path.join(landing, "part-1.parquet"))
    _run(spark, landing, base, counts)
    pq.write_table(parts[2], os.path.join(landing, "part-2.parquet"))
    _run(spark, landing, base, counts)

    raw = spark.read.schema(PRODUCT_EVENTS).parquet(landing)
    expected = clean_events(raw.filter(ingest.on_time(CFG)))
    landed = spark.read.schema(ingest.LANDED_EVENTS_SCHEMA).parquet(f"{base}/events")
    cols = ["event_id", "event", "ts", "day", "landing_source"]
    assert sorted(landed.select(*cols).collect()) == sorted(expected.select(*cols).collect())
    assert landed.filter(F.col("event_id") == 987654321).count() == 0

    opens = {r.day: r.opens for r in ingest.daily_totals(spark, f"{base}/opens", "day date, opens long", ["day"]).collect()}
    exact = {r.day: r.opens for r in batch_events.daily_opens(raw, CFG).collect() if r.opens}
    assert {d: v for d, v in opens.items() if CFG.launch_day <= d <= CFG.as_of_day} == exact


def test_replayed_batch_changes_nothing(spark, sf0001, tmp_path):
    base = str(tmp_path / "out")
    raw = spark.read.schema(PRODUCT_EVENTS).parquet(os.path.join(sf0001, "product_events.parquet"))
    handle = ingest.event_batches(CFG, f"{base}/events", {f"{base}/steps": ingest.daily_step_users_count(CFG)})
    handle(raw, 0)
    schema = "step string, day date, users long"
    first = sorted(ingest.daily_totals(spark, f"{base}/steps", schema, ["step", "day"]).collect())
    handle(raw, 0)
    landed = spark.read.schema(ingest.LANDED_EVENTS_SCHEMA).parquet(f"{base}/events")
    assert landed.count() == landed.select("event_id").distinct().count() == raw.select("event_id").distinct().count()
    assert sorted(ingest.daily_totals(spark, f"{base}/steps", schema, ["step", "day"]).collect()) == first
    handle(raw.limit(10), 1)
    assert sorted(ingest.daily_totals(spark, f"{base}/steps", schema, ["step", "day"]).collect()) == first


def test_a_batch_stopped_at_any_point_counts_once(spark, sf0001, tmp_path):
    base, schema = str(tmp_path / "out"), "day date, visitors long"
    raw = spark.read.schema(PRODUCT_EVENTS).parquet(os.path.join(sf0001, "product_events.parquet")).cache()
    early, late = raw.filter("event_id % 3 != 0"), raw.filter("event_id % 3 != 1")
    visitors = ingest.daily_visitors_count(CFG)

    def stop(rows):
        raise RuntimeError("stopped")

    whole = ingest.event_batches(CFG, f"{base}/events", {f"{base}/visitors": visitors})
    broken = ingest.event_batches(CFG, f"{base}/events", {f"{base}/visitors": visitors, f"{base}/other": ingest.DailyCount(stop)})
    landing_only = ingest.event_batches(CFG, f"{base}/events")
    whole(early, 0)
    with pytest.raises(RuntimeError):
        broken(late, 1)  # counted, not landed
    landing_only(late.limit(400), 1)  # landed in part
    whole(late, 1)
    got = {r.day: r.visitors for r in ingest.daily_totals(spark, f"{base}/visitors", schema, ["day"]).collect()}
    exact = {r.day: r.visitors for r in batch_events.daily_visitors(raw, CFG).collect() if r.visitors}
    assert {d: v for d, v in got.items() if CFG.launch_day <= d <= CFG.as_of_day} == exact
    landed = spark.read.schema(ingest.LANDED_EVENTS_SCHEMA).parquet(f"{base}/events")
    assert landed.count() == raw.select("event_id").distinct().count()


def test_files_arriving_newest_first_give_the_same_result(spark, sf0001, tmp_path):
    landing, base = str(tmp_path / "landing"), str(tmp_path / "out")
    os.makedirs(landing)
    events = pq.read_table(os.path.join(sf0001, "product_events.parquet")).sort_by([("ts", "descending")])
    n = events.num_rows
    for i, start in enumerate(range(0, n, n // 4 + 1)):
        pq.write_table(events.slice(start, n // 4 + 1), os.path.join(landing, f"part-{i}.parquet"))
    counts = {f"{base}/visitors": ingest.daily_visitors_count(CFG)}
    _run(spark, landing, base, counts)
    raw = spark.read.schema(PRODUCT_EVENTS).parquet(landing)
    got = {r.day: r.visitors for r in ingest.daily_totals(spark, f"{base}/visitors", "day date, visitors long",
                                                            ["day"]).collect()}
    exact = {r.day: r.visitors for r in batch_events.daily_visitors(raw, CFG).collect() if r.visitors}
    assert {d: v for d, v in got.items() if CFG.launch_day <= d <= CFG.as_of_day} == exact


def test_response_stream_replay_matches_the_daily_counts(spark, sf0001, tmp_path):
    from launchlens.plans import forms
    from launchlens.sources.schemas import FORM_RESPONSES

    base = str(tmp_path / "out")
    raw = spark.read.schema(FORM_RESPONSES).parquet(os.path.join(sf0001, "form_responses.parquet"))
    handle = ingest.response_batches(CFG, f"{base}/responses", f"{base}/daily")
    handle(raw, 0)
    handle(raw, 0)
    handle(raw.limit(50), 1)
    got = sorted(ingest.daily_totals(spark, f"{base}/daily", "day date, completed long, eligible long",
                                      ["day"]).select("day", "completed", "eligible").collect())
    assert got == sorted(forms.eligibility_daily(raw, CFG).collect())


def test_a_job_started_again_goes_on_with_new_files(spark, tmp_path):
    def arrive(first, many):  # events made up for the test
        rows = [{"event_id": i, "user_id": i, "event": CFG.lead_form_views[0], "ts": at("2026-08-01"), "received_at": at("2026-08-01"),
                 "properties": {"landing_source": CFG.flow}} for i in range(first, first + many)]
        table(spark, "product_events", rows).coalesce(1).write.mode("append").parquet(str(tmp_path / "in" / "product_events.parquet"))

    def run():
        return [r.opens for r in jobs.stream_daily_opens(spark, str(tmp_path / "in"), store=str(tmp_path / "store")).collect()]

    arrive(1, 3)
    assert run() == [3] and run() == [3]
    arrive(3, 3)
    assert run() == [5]


def test_a_file_is_not_sorted_before_its_rows_are_dealt_out(spark, sf0001, monkeypatch):
    monkeypatch.setattr(ingest, "TASK_ROWS", 500)
    raw = spark.read.schema(PRODUCT_EVENTS).parquet(os.path.join(sf0001, "product_events.parquet"))
    once = ingest.distinct_events(CFG, raw)
    plan = once._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.rindex("Exchange") > plan.rindex("Sort ")
    sizes = [r.n for r in once.groupBy(F.spark_partition_id().alias("task")).agg(F.count(F.lit(1)).alias("n")).collect()]
    assert sum(sizes) == raw.filter(ingest.on_time(CFG)).select("event_id").distinct().count() and max(sizes) < 1000


def test_a_large_batch_is_written_by_many_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ingest, "TASK_ROWS", 100)
    rows = spark.range(2000).selectExpr("id AS user_id", "date'2026-08-01' AS day")
    ingest._append(rows, str(tmp_path / "members"), ["day", "user_id"], 0)
    written = spark.read.parquet(str(tmp_path / "members")).groupBy(F.input_file_name()).count().collect()
    assert sum(r["count"] for r in written) == 2000 and max(r["count"] for r in written) < 300


def test_a_very_large_batch_is_dealt_out_without_gathering_it(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ingest, "TASK_ROWS", 10)
    at = F.timestamp_seconds(F.lit(1_785_600_000))
    raw = spark.range(5000).select(
        F.col("id").alias("event_id"), F.col("id").alias("user_id"), F.lit("Landing view").alias("event"),
        at.alias("ts"), at.alias("received_at"), F.create_map(F.lit("platform"), F.lit("web")).alias("properties"))
    most = int(spark.sparkContext.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    once = ingest.distinct_events(CFG, raw)
    assert once.count() == 5000 and once.rdd.getNumPartitions() <= most
    ingest._append(once, str(tmp_path / "events"), ["day", "event_id"], 0)
    landed = spark.read.parquet(str(tmp_path / "events"))
    assert landed.count() == 5000 and landed.select(F.input_file_name()).distinct().count() <= most
