"""Session helpers: a local session for tests and tools, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(cores: int = 8, app: str = "metafold") -> SparkSession:
    """A local session tuned for small inputs (tests, benchmarks, trials)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for tables, staging data, checkpoints and stream state.

    It is the session's ``spark.checkpoint.dir``. Only a local-mode session without one
    gets a fresh temporary folder; a cluster session must name a shared folder.
    """
    root = spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder shared by all executors")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="metafold-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job run under the work root."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
