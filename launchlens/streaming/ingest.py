"""Structured Streaming jobs over arriving export files.

Each micro-batch is handled by `foreachBatch` against tables in the shared
folder, and every step is idempotent, so a batch replayed after a stop changes
nothing that already landed:

1. Rows arriving more than the lateness tolerance after their event time are
   left out (a per-row rule, so the result does not depend on arrival order).
2. The batch is de-duplicated, then joined with the ids landed on the days it
   touches; only unseen rows go on and are appended, by day, with the batch id.
   The landed table is the de-duplication state, so no id set is held in memory.
3. Daily counts are kept as differences: each batch adds what its own new rows
   change, and `daily_totals` adds the differences up.  Users are counted once a
   day, so a table of the users seen per day tells which of them are new.  Late
   rows therefore update earlier days, and no batch counts a day again.

A batch that is run again, after a stop at any point, finds the state of the
batches before it, as all tables carry batch ids.  It lands what is missing and
writes the same differences once more, which count once.  Batch ids come from the
query's checkpoint, so tables and checkpoint belong together.

The touched days of a batch are collected to the driver: they are bounded by the
calendar (about a week per live batch under the lateness rule), and a static
filter on them prunes the tables' partitions.

Progress is tracked in the query's checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from launchlens.config import DashboardConfig
from launchlens.functions.columns import utc_date
from launchlens.plans.forms import flatten_responses
from launchlens.sources.schemas import FORM_RESPONSES, PRODUCT_EVENTS

LANDED_EVENTS_SCHEMA = (
    "event_id long, user_id long, event string, ts timestamp, received_at timestamp, "
    "properties map<string,string>, landing_source string, batch_id long, day date")
LANDED_RESPONSES_SCHEMA = "token string, form_id string, qualified string, batch_id long, day date"
TASK_ROWS = 200_000  # about so many rows of a batch are sorted in one task
MOST_TASKS = 200  # rows dealt among more tasks than this are first gathered in memory and sorted (Spark's default)


class DailyCount(NamedTuple):
    """What a stream counts per day.

    `count` gives the counts of rows that were never seen before.  With `once`, it
    first gives the rows' distinct members (columns `schema`, one of them `day`),
    and `count` gets those that no earlier batch had.
    """

    count: Callable[[DataFrame], DataFrame]
    once: Callable[[DataFrame], DataFrame] | None = None
    schema: str = "user_id long, day date"


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def on_time(cfg: DashboardConfig) -> Column:
    """Rows that arrived within the lateness tolerance of their event time."""
    return F.col("received_at") <= F.col("ts") + F.expr(f"INTERVAL {int(cfg.late_tolerance_days)} DAYS")


def tasks_for(rows: DataFrame) -> int:
    """Among how many tasks to deal `rows`.

    A file may hold many millions of rows that one task reads, so those rows must go
    straight to their tasks' files.  In a batch beyond `TASK_ROWS * MOST_TASKS` rows,
    each task therefore gets more rows instead.
    """
    return min(MOST_TASKS, 1 + rows.count() // TASK_ROWS)


def distinct_events(cfg: DashboardConfig, batch: DataFrame) -> DataFrame:
    """The on-time events of a batch, each once.

    Rows are dealt out by id first: whole rows are sorted to find copies, and the
    part of a large file that one task reads would be too much to sort.
    """
    return batch.filter(on_time(cfg)).select(
        "event_id", "user_id", "event", "ts", "received_at", "properties",
        F.col("properties")["landing_source"].alias("landing_source"),
        utc_date("ts").alias("day")).repartition(tasks_for(batch), "event_id").dropDuplicates(["event_id"])


def _batch_days(batch: DataFrame) -> list:
    """The distinct days of a batch.  Bounded by the calendar, not by the data: with the
    lateness rule a live batch touches about a week of days."""
    return [r[0] for r in batch.select("day").distinct().collect()]


def _new_rows(batch: DataFrame, table: str, keys: list[str], schema: str, days: list, batch_id: int) -> DataFrame:
    """The rows of `batch` that no earlier batch landed; `landed` tells which of them this one did, before a stop.

    Of the table, only the keys on the batch's days are read (a static partition filter).
    """
    known = read_or_empty(batch.sparkSession, table, schema).filter(F.col("day").isin(days))
    known = known.select(*keys, F.lit(True).alias("landed"), F.coalesce("batch_id", F.lit(-1)).alias("batch_id"))
    return batch.join(known, keys, "left").filter(F.col("landed").isNull() | (F.col("batch_id") == batch_id)).drop("batch_id")


def _append(rows: DataFrame, table: str, keys: list[str], batch_id: int) -> None:
    """Append rows by range on (day, id), so each day lands in few files even when one day is hot.

    Each task sorts its rows by day to write them, so their number is kept even too.
    """
    (rows.withColumn("batch_id", F.lit(batch_id).cast("long")).repartitionByRange(tasks_for(rows), *keys)
     .write.mode("append").partitionBy("day").parquet(table))


def _add_changes(new: DataFrame, days: list, counted: DailyCount, table: str, batch_id: int) -> None:
    """Append what the new rows of a batch change in the daily counts."""
    stamp = F.lit(batch_id).cast("long").alias("batch_id")
    if counted.once is None:
        counted.count(new).select("*", stamp).coalesce(1).write.mode("append").parquet(f"{table}/changes")
        return
    members = counted.once(new).distinct()
    seen = read_or_empty(new.sparkSession, f"{table}/members", f"{counted.schema}, batch_id long")
    seen = seen.filter(F.col("day").isin(days) & (F.col("batch_id") < batch_id))
    first = members.join(seen, members.columns, "left_anti").persist()
    counted.count(first).select("*", stamp).coalesce(1).write.mode("append").parquet(f"{table}/changes")
    _append(first, f"{table}/members", ["day", "user_id"], batch_id)
    first.unpersist()


def _land(batch: DataFrame, table: str, keys: list[str], schema: str, batch_id: int, counts: dict[str, DailyCount]) -> None:
    """Count the new rows of a batch, then land them.

    Landing comes last: Spark drops what it holds of a table's readers when the table grows.
    """
    days = _batch_days(batch)
    if not days:
        return
    new = _new_rows(batch, table, keys, schema, days, batch_id).persist()
    for daily_table, counted in counts.items():
        _add_changes(new, days, counted, daily_table, batch_id)
    _append(new.filter("landed is null").drop("landed"), table, keys, batch_id)
    new.unpersist()


def daily_totals(spark: SparkSession, table: str, schema: str, keys: list[str]) -> DataFrame:
    """The current daily counts: the sums of all batches' changes, each batch counted once."""
    changes = read_or_empty(spark, f"{table}/changes", f"{schema}, batch_id long").dropDuplicates([*keys, "batch_id"])
    counts = [c for c in changes.columns if c not in (*keys, "batch_id")]
    return changes.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in counts))


def event_batches(cfg: DashboardConfig, events_table: str,
                  counts: dict[str, DailyCount] | None = None) -> Callable[[DataFrame, int], None]:
    """The foreachBatch handler: land unseen on-time events, then add to the daily counts."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = distinct_events(cfg, batch).persist()
        try:
            _land(rows, events_table, ["day", "event_id"], LANDED_EVENTS_SCHEMA, batch_id, counts or {})
        finally:
            rows.unpersist()

    return handle


def response_batches(cfg: DashboardConfig, responses_table: str, daily_table: str) -> Callable[[DataFrame, int], None]:
    """The foreachBatch handler for form responses: land unseen counted tokens, then add to the daily counts."""
    from launchlens.functions.columns import ts_lit

    def handle(batch: DataFrame, batch_id: int) -> None:
        flat = flatten_responses(batch.filter(F.col("form_id") == cfg.form_id))
        counted = flat.filter(F.col("submitted_at") >= ts_lit(cfg.launch)).select(
            "token", "form_id", "qualified", "day").persist()
        try:
            _land(counted, responses_table, ["day", "token"], LANDED_RESPONSES_SCHEMA, batch_id,
                  {daily_table: DailyCount(daily_responses)})
        finally:
            counted.unpersist()

    return handle


def daily_responses(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("day").isNotNull()).groupBy("day").agg(
        F.count(F.lit(1)).alias("completed"), F.count_if(F.col("qualified") == "yes").alias("eligible"))


def daily_opens_count(cfg: DashboardConfig) -> DailyCount:
    opened = F.col("event").isin(list(cfg.lead_form_views)) & (F.col("landing_source") == cfg.flow)
    return DailyCount(lambda rows: rows.filter(opened).groupBy("day").agg(F.count(F.lit(1)).alias("opens")))


def daily_visitors_count(cfg: DashboardConfig) -> DailyCount:
    visited = (F.col("event") == cfg.site_visit_event) & F.col("user_id").isNotNull()
    return DailyCount(lambda users: users.groupBy("day").agg(F.count(F.lit(1)).alias("visitors")),
                      lambda rows: rows.filter(visited).select("user_id", "day"))


def daily_step_users_count(cfg: DashboardConfig) -> DailyCount:
    step = F.create_map(*[F.lit(x) for name, event in cfg.steps for x in (event, name)])[F.col("event")]
    taken = (F.col("event").isin([e for _, e in cfg.steps])
             & (F.col("landing_source") == cfg.flow) & F.col("user_id").isNotNull())
    return DailyCount(lambda users: users.groupBy("step", "day").agg(F.count(F.lit(1)).alias("users")),
                      lambda rows: rows.filter(taken).select(step.alias("step"), "user_id", "day"),
                      "step string, user_id long, day date")


def start_event_stream(spark: SparkSession, source_dir: str, file_glob: str, cfg: DashboardConfig,
                       events_table: str, checkpoint: str, counts: dict[str, DailyCount] | None = None,
                       available_now: bool = True, max_files_per_trigger: int | None = None):
    """Start the event landing stream over files arriving in `source_dir`."""
    reader = spark.readStream.schema(PRODUCT_EVENTS).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (reader.parquet(source_dir).writeStream
              .foreachBatch(event_batches(cfg, events_table, counts))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_response_stream(spark: SparkSession, source_dir: str, file_glob: str, cfg: DashboardConfig,
                          responses_table: str, daily_table: str, checkpoint: str,
                          available_now: bool = True, max_files_per_trigger: int | None = None):
    """Start the form-response stream over export pages arriving in `source_dir`."""
    reader = spark.readStream.schema(FORM_RESPONSES).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (reader.parquet(source_dir).writeStream
              .foreachBatch(response_batches(cfg, responses_table, daily_table))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
