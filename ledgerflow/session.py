"""Session settings and the shared work folder.

Jobs that write (staging store, import tables, exports, stream checkpoints)
write under the folder the cluster names in ``spark.checkpoint.dir``. Only
when a session has none (a local test run) is a fresh temporary folder used.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Parsing invoices takes far more time than their bytes suggest, so small partitions are worth their tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def local_session(app: str = "ledgerflow", cores: int = 8) -> SparkSession:
    """A local session for tests and trial runs (Spark UI off)."""
    b = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.driver.memory", "8g")
    )
    for k, v in RECOMMENDED_CONF.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _context(spark: SparkSession):
    """The SparkContext of a classic session; None for a remote (Spark Connect) session."""
    try:
        return spark.sparkContext
    except Exception:  # remote sessions have no SparkContext
        return None


def shared_folder(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir``.

    Where it is unset, a local session gets a new temporary folder; on a
    cluster that is an error, since executors could not see each other's files.
    """
    sc = _context(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if sc is None or not sc.getCheckpointDir():
        if not configured and (sc is None or not sc.master.startswith("local") or sc.master.startswith("local-cluster")):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        if sc is not None:
            sc.setCheckpointDir(configured or tempfile.mkdtemp(prefix="ledgerflow-"))
    # Where the setting is missing, the context knows the folder; a running session does not take the setting any more.
    return (configured or sc.getCheckpointDir()).rstrip("/")


def new_work_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_folder(spark)}/{job}/{uuid.uuid4().hex}"
