"""Landing exports as clean tables, and serialising published blocks.

Every writer writes a complete table into a folder that must not exist yet and
never deletes anything.  A rerun, or a resume after a stop, writes a fresh
folder; a folder is complete when Spark's `_SUCCESS` marker is in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchlens.plans.published import block_payloads


def export_blocks(snapshot: DataFrame, folder: str) -> DataFrame:
    """Write each block of the newest version as one JSON document under `folder/block=<name>/`."""
    payloads = block_payloads(snapshot)
    payloads.repartition("block").write.mode("errorifexists").partitionBy("block").text(folder)
    back = snapshot.sparkSession.read.schema("value string, block string").text(folder)
    return back.select("block", F.col("value").alias("payload"))


def _write_read(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def key_report(name: str, table: DataFrame, users_email: bool = False) -> DataFrame:
    """One row: rows, rows with a null id, rows whose id repeats, and shared emails (users only)."""
    per_id = table.groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    report = per_id.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("id").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("null_ids"),
        F.coalesce(F.sum(F.when(F.col("id").isNotNull() & (F.col("n") > 1), F.col("n"))), F.lit(0))
        .cast("long").alias("repeated_ids"))
    if users_email:
        shared = (table.filter(F.col("email").isNotNull())
                  .groupBy(F.lower("email").alias("email_key"))
                  .agg(F.count_distinct("id").alias("ids"))
                  .agg(F.count_if(F.col("ids") > 1).cast("long").alias("shared_emails")))
    else:
        shared = table.sparkSession.createDataFrame([(0,)], "shared_emails long")
    both = report.unionByName(shared, allowMissingColumns=True)
    return both.agg(*[F.max(c).alias(c) for c in ("row_count", "null_ids", "repeated_ids", "shared_emails")]
                    ).select(F.lit(name).alias("table"), "row_count", "null_ids", "repeated_ids",
                             F.coalesce("shared_emails", F.lit(0)).cast("long").alias("shared_emails"))


def load_business_tables(tables, names, folder: str) -> DataFrame:
    """Land each business table unchanged under `folder/<name>` and report on its id key.

    The report is computed from the written copy, so it describes what landed.
    """
    reports = []
    for name in names:
        landed = _write_read(tables[name], f"{folder}/{name}")
        reports.append(key_report(name, landed, users_email=(name == "users")))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def clean_events(events: DataFrame) -> DataFrame:
    """One row per event_id with its UTC day and landing source, laid out for a day-partitioned write.

    Range partitioning on (day, event_id) does the de-duplication shuffle and
    groups each day into few tasks, so a day becomes a few files rather than
    one file per task; a heavy day is split across tasks by event_id.
    """
    from launchlens.functions.columns import utc_date

    rows = events.select(
        "event_id", "user_id", "event", "ts", "received_at", "properties",
        utc_date("ts").alias("day"), F.col("properties")["landing_source"].alias("landing_source"))
    return rows.repartitionByRange("day", "event_id").dropDuplicates(["day", "event_id"])


LANDED_EVENT_COLUMNS = ("event_id", "user_id", "event", "ts", "received_at", "properties", "day", "landing_source")


def load_product_events(events: DataFrame, folder: str) -> DataFrame:
    """Land the event export as a de-duplicated table partitioned by day."""
    return _write_read(clean_events(events), folder, "day").select(*LANDED_EVENT_COLUMNS)


def load_form_responses(responses: DataFrame, folder: str) -> DataFrame:
    """Land the nested form export as one flat row per token."""
    from launchlens.plans.forms import landed_responses

    return _write_read(landed_responses(responses), folder)


def load_campaign_series(series: DataFrame, folder: str) -> DataFrame:
    """Land campaign pulls as long daily rows, newer pulls overwriting the days they cover."""
    from launchlens.plans.campaigns import campaign_daily

    return _write_read(campaign_daily(series), folder)
