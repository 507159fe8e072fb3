"""Session helpers: a tuned local session for tests and benches, and run folders.

Jobs never hard-code where they write. Intermediate and output tables go
under the folder the cluster names in `spark.checkpoint.dir` (a shared
file system on a real cluster); a session without one gets a fresh local
folder, which only makes sense for local runs.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(app_name: str = "applens", cores: int = 8, shuffle_partitions: int | None = None) -> SparkSession:
    """A local session with the settings applens is tuned for (AQE on, UI off)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from the session's `spark.checkpoint.dir`; only a local session
    that has none gets a new temporary folder of its own.
    """
    conf_root = spark.conf.get("spark.checkpoint.dir", None)
    try:
        context = spark.sparkContext
    except Exception:  # Spark Connect sessions have no SparkContext; the conf decides
        context = None
    context_root = context.getCheckpointDir() if context is not None else None
    if conf_root and context is not None and not context_root:
        context.setCheckpointDir(conf_root)
    root = conf_root or context_root
    if root:
        return root.rstrip("/")
    if context is None or not context.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running applens jobs on a cluster")
    root = tempfile.mkdtemp(prefix="applens-")
    context.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/applens/{name}-{uuid.uuid4().hex[:12]}"
