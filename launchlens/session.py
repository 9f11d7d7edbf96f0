"""Session settings and the shared work folder.

Jobs that write (landing tables, snapshots, streams) put their output under a
folder the cluster shares.  It is taken from the session: the setting
`spark.launchlens.workDir` if present, else the checkpoint folder the cluster
names (`spark.checkpoint.dir`, or the one set with `setCheckpointDir`).  On a
cluster with neither, jobs refuse to run.  Only a local-mode session, where
the one machine is the whole cluster, gets a fresh folder of its own, which is
then also its checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_DIR_KEY = "spark.launchlens.workDir"

# Settings a job of this package expects; a cluster sizes the partition counts.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for this package's written tables."""
    folder = spark.conf.get(WORK_DIR_KEY, None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = ensure_checkpoint_dir(spark)
    return folder.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local-mode session without one gets a new folder."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"no shared folder: set {WORK_DIR_KEY} or spark.checkpoint.dir for this session")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="launchlens-"))
    return sc.getCheckpointDir()


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of `job`, under the shared folder."""
    return f"{shared_folder(spark)}/launchlens/{job}/{uuid.uuid4().hex}"


def local_session(app: str = "launchlens", cores: str = "*", partitions: int = 8) -> SparkSession:
    """A local session with the package's settings, for tests and single-machine runs."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(partitions))
    builder = builder.config("spark.driver.memory", "8g")
    builder = builder.config("spark.ui.showConsoleProgress", "false")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
