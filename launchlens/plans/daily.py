"""The daily job: every block computed, guarded, merged, reconciled and published.

Sources are materialised one by one so that a broken source is recorded and
skipped rather than failing the run; its keys keep their last published values.
`run_refresh` commits every run to a `SnapshotStore` that continues the given
history, and reports whether anything but the stamp changed; `publish_changes`
commits only runs that changed something.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from launchlens.config import DashboardConfig
from launchlens.plans import headline, published, refresh
from launchlens.plans.headline import Sources
from launchlens.session import ensure_checkpoint_dir
from launchlens.sources.snapshots import SnapshotStore, newest_id, newest_version
from launchlens.sources.tables import Tables

log = logging.getLogger(__name__)


@dataclass
class RefreshResult:
    snapshot_id: int
    written: DataFrame
    report: DataFrame
    changes: DataFrame
    summary: DataFrame


def run_refresh(spark: SparkSession, tables: Tables, cfg: DashboardConfig, store_path: str,
                isolate: bool = True, history: DataFrame | None = None) -> RefreshResult:
    """Refresh once at `cfg.as_of` and publish a new version under `store_path`.

    `history` is the published history the store continues (by default the
    input `dashboard_snapshot` table); earlier versions are never rewritten.
    """
    store = SnapshotStore(spark, store_path, tables.dashboard_snapshot if history is None else history)
    rows, report, failures = _refreshed(spark, tables, cfg, store.published(), isolate)
    version = store.publish(rows, cfg.as_of)
    written = store.version(version)
    changes = published.detect_changes(store.published())
    findings = report.agg(F.count(F.lit(1)).alias("findings"))
    rows = written.agg(F.count(F.lit(1)).alias("rows"))
    summary = (changes.unionByName(findings, allowMissingColumns=True)
               .unionByName(rows, allowMissingColumns=True)
               .agg(F.max("changed").alias("changed"), F.max("added").alias("added"),
                    F.max("removed").alias("removed"), F.max("findings").alias("findings"),
                    F.max("rows").alias("rows"))
               .select(F.lit(version).cast("long").alias("snapshot_id"),
                       F.lit(cfg.as_of).cast("timestamp").alias("refreshed_at"),
                       "rows", "changed", "added", "removed", "findings",
                       F.lit(len(failures)).cast("long").alias("failed_sources")))
    return RefreshResult(version, written, report, changes, summary)


def _refreshed(spark: SparkSession, tables: Tables, cfg: DashboardConfig, snapshot: DataFrame,
               isolate: bool = True) -> tuple[DataFrame, DataFrame, list[tuple[str, str]]]:
    """The rows of the version that follows `snapshot`, the findings, and the sources that failed."""
    ensure_checkpoint_dir(spark)
    if isolate:
        sources, failures = Sources.isolated(tables, cfg)
    else:
        sources, failures = Sources.lazy(tables, cfg), []
    row = headline.headline_row(spark, sources, cfg).checkpoint(eager=True)
    gated = refresh.sanity_gate(row, snapshot).checkpoint(eager=True)
    owned = refresh.refresh_owned(spark, row, gated, sources, snapshot)
    merged = refresh.merge_trend(spark, sources, snapshot, cfg)
    with ThreadPoolExecutor(max_workers=2) as pool:
        owned, merged = pool.map(lambda df: df.checkpoint(eager=True), [owned, merged])
    reconciled = refresh.reconcile_totals(merged, owned, cfg)
    report = refresh.refresh_report(spark, failures, gated, reconciled).checkpoint(eager=True)
    return refresh.snapshot_rows(owned, merged), report, failures


def publish_changes(spark: SparkSession, tables: Tables, runs: list[DashboardConfig], store_path: str) -> DataFrame:
    """Refresh once per entry of `runs`, each from the store's newest version; only changed data adds a version.

    Failed sources, held values and totals that disagree are logged as warnings.
    Returns a row per run: the refresh day and stamp in the dashboard's time zone,
    the store's newest version afterwards, and the rows added and removed.
    """
    store = SnapshotStore(spark, store_path, tables.dashboard_snapshot)
    out = []
    for number, cfg in enumerate(runs, 1):
        snapshot = store.published()
        rows, report, _ = _refreshed(spark, tables, cfg, snapshot)
        rows = rows.checkpoint()
        for finding in report.collect():
            log.warning("run %d: %s %s: %s", number, finding.kind, finding.subject, finding.detail)
        found = published.compare_versions(rows, newest_version(snapshot)).first()
        version = store.publish(rows, cfg.as_of) if found.changed else newest_id(snapshot).first()[0]
        out.append((number, cfg.as_of_day, version, found.changed, found.added, found.removed, cfg.stamp))
    return spark.createDataFrame(out, "run int, refresh_day date, snapshot_id bigint, changed boolean, added bigint, "
                                      "removed bigint, stamp string")
