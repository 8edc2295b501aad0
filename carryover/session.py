"""Session helpers: a tuned local session for tests and a shared work area.

Jobs that stage rows, cut lineage or keep a target table for a scenario write
under the folder named by ``spark.checkpoint.dir``.  On a cluster that setting
must point at shared storage; it is read from the session and never replaced.
Only a local session without the setting gets a fresh private folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  app: str = "carryover") -> SparkSession:
    """A local session configured the way the library expects.

    UTC session time, ANSI mode on (the default), adaptive execution with
    partition coalescing and skew-join splitting, and no web UI.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The checkpoint folder configured for this session, if any."""
    configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    value = spark.conf.get("spark.checkpoint.dir", None)
    return value or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only when unset.

    A configured folder is always kept.  When none is configured, a local
    session gets a fresh private folder; any other master raises, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "before running loads on a cluster")
    folder = tempfile.mkdtemp(prefix="carryover-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared work area for one run."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/carryover-work/{name}-{uuid.uuid4().hex}"


def stage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Materialise ``df`` once as Parquet in the shared work area and return
    a frame reading it back.

    This cuts the lineage: later actions (counts, the append, the returned
    frame) read the same rows instead of re-running the plan, which could
    give different answers once the target has changed, and a lost executor
    re-reads files rather than recomputing.  One job writes the rows (a
    reliable ``checkpoint()`` runs the plan twice unless it is cached first).
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    df.write.mode("error").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
