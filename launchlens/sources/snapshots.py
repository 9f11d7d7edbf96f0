"""The published dashboard: a versioned long table of values.

Rows are (snapshot_id, refreshed_at, block, metric, arm, day, value); `day` is
set only in the TREND block.  A larger snapshot_id is newer.

`SnapshotStore` publishes new versions beside earlier ones and never deletes.
Each publish attempt writes its rows to a folder of its own,
`versions/attempt=<uuid>/`.  Only then does it claim an id, by moving a small
record of the attempt to `commits/snapshot_id=<id>/`, which succeeds for one
attempt only; one that comes too late takes the next id.  Readers see committed
attempts only, so a version is visible when complete, an attempt that was stopped
stays invisible, and any number of jobs can publish at the same time.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from launchlens.sources.files import move_if_free
from launchlens.sources.schemas import DASHBOARD_SNAPSHOT

KEY = ("block", "metric", "arm", "day")
VALUE_COLUMNS = [f.name for f in DASHBOARD_SNAPSHOT.fields]
KEY_TYPES = "block string, metric string, arm string, day date"
COMMIT_SCHEMA = "attempt string, snapshot_id long"


def newest_id(snapshot: DataFrame) -> DataFrame:
    """One row: the largest snapshot_id (null when there is none)."""
    return snapshot.agg(F.max("snapshot_id").alias("snapshot_id"))


def newest_version(snapshot: DataFrame) -> DataFrame:
    """The rows of the newest version.  The id is a one-row aggregate, broadcast to the scan."""
    return snapshot.join(F.broadcast(newest_id(snapshot)), "snapshot_id")


def previous_version(snapshot: DataFrame) -> DataFrame:
    """The rows of the version before the newest (empty with a single version)."""
    newest = newest_id(snapshot).withColumnRenamed("snapshot_id", "newest")
    older = snapshot.join(F.broadcast(newest), F.col("snapshot_id") < F.col("newest")).drop("newest")
    return older.join(F.broadcast(newest_id(older)), "snapshot_id")


def key_values(version: DataFrame) -> DataFrame:
    """One value per key of a version; a repeated key keeps its largest value."""
    return version.groupBy(*KEY).agg(F.max("value").alias("value"))


def latest_snapshot(snapshot: DataFrame) -> DataFrame:
    """The newest version, one row per key, with its id and refresh time."""
    newest = newest_version(snapshot)
    return newest.groupBy(*KEY).agg(
        F.max("snapshot_id").alias("snapshot_id"), F.max("refreshed_at").alias("refreshed_at"),
        F.max("value").alias("value")).select(*VALUE_COLUMNS)


def published(snapshot: DataFrame, block: str | None = None, arm: str | None = None) -> DataFrame:
    """(block, metric, arm, day, value) of the newest version, optionally one block or arm."""
    rows = key_values(newest_version(snapshot))
    if block is not None:
        rows = rows.filter(F.col("block") == block)
    if arm is not None:
        rows = rows.filter(F.col("arm") == arm)
    return rows


class SnapshotStore:
    """Versions published by this package, optionally continuing an existing history.

    A version is a table of values by key.  The keys are the dashboard's, or those
    that `keys` lists with their types.
    """

    def __init__(self, spark: SparkSession, path: str, history: DataFrame | None = None, keys: str = KEY_TYPES) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.history = history
        self.schema = StructType.fromDDL(f"snapshot_id long, refreshed_at timestamp, {keys}, value double")

    def _commits(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.path}/commits")
        except AnalysisException as err:
            if err.getCondition() == "PATH_NOT_FOUND":
                return None
            raise

    def published(self) -> DataFrame:
        """Every committed version, after the history this store continues."""
        frames = [] if self.history is None else [self.history.select(*self.schema.names)]
        commits = self._commits()
        if commits is not None:
            written = StructType([*self.schema.fields[1:], StructField("attempt", StringType())])
            rows = self.spark.read.schema(written).parquet(f"{self.path}/versions")
            frames.append(rows.join(commits, "attempt").select(*self.schema.names))
        return reduce(DataFrame.unionByName, frames) if frames else self.spark.createDataFrame([], self.schema)

    def next_id(self) -> int:
        """One more than the largest published id (1 for an empty history)."""
        known = [df for df in (self.history, self._commits()) if df is not None]
        return 1 + max((newest_id(df).first()[0] or 0 for df in known), default=0)

    def publish(self, rows: DataFrame, refreshed_at: dt.datetime) -> int:
        """Write `rows` (the keys and value) as a new version, commit it, and return its id.

        Publishers may run at the same time.  Each gets an id of its own, in the
        order of their commits.
        """
        attempt = uuid.uuid4().hex
        keys = self.schema.names[2:-1]
        rows.select(F.lit(refreshed_at).cast("timestamp").alias("refreshed_at"), *keys, F.col("value").cast("double").alias("value")
                    ).write.parquet(f"{self.path}/versions/attempt={attempt}")
        record = f"{self.path}/pending/_{attempt}"
        self.spark.createDataFrame([(attempt,)], "attempt string").coalesce(1).write.parquet(record)
        version = self.next_id()
        while not move_if_free(self.spark, record, f"{self.path}/commits/snapshot_id={version}"):
            version += 1
        return version

    def version(self, snapshot_id: int) -> DataFrame:
        return self.published().filter(F.col("snapshot_id") == snapshot_id)
