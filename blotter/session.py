"""Session settings and the shared work folder.

Jobs that must write files (exports, round trips, streaming checkpoints)
write under the folder named by ``spark.checkpoint.dir``. On a cluster that
setting must point at shared storage; it is read from the session and never
replaced. Only a local session without the setting gets a private folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app: str = "blotter",
                  shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """Build a session with the settings the jobs are tuned for.

    AQE stays on so that shuffle partitions coalesce and skewed joins split at
    run time; the session time zone is UTC so dates never shift.
    """
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # State of streams lives on executor disks instead of in the heap.
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """Return the shared work folder, ``spark.checkpoint.dir``.

    A local session without the setting gets a new private folder, which is
    also registered as the checkpoint folder. Any other session must name one.
    """
    configured = spark.conf.get(_CHECKPOINT_KEY, None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder on shared storage; "
            "jobs write their outputs and checkpoints there")
    folder = tempfile.mkdtemp(prefix="blotter-")
    spark.sparkContext.setCheckpointDir(folder)
    spark.conf.set(_CHECKPOINT_KEY, folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A path under the work folder that no earlier run has used."""
    base = work_dir(spark)
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"
