"""Session helpers: a tuned local session for tests and tools, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC rendering of timestamps, AQE for runtime re-planning
# (partition coalescing and skew-join splitting), ANSI arithmetic.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    # A response object may repeat a member name; the last one counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "stratus") -> SparkSession:
    """A local session with the recommended settings (for tests, benchmarks and tools)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", os.environ.get("STRATUS_DRIVER_MEMORY", "8g"))
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_work_dir(spark: SparkSession) -> str:
    """The shared folder for staged tables and checkpoints: ``spark.checkpoint.dir``.

    On a cluster this must name storage every executor can reach, and it is required.
    Only in local mode, when it is unset, a fresh folder is made and registered.
    """
    conf = spark.sparkContext.getConf()
    path = spark.conf.get("spark.checkpoint.dir", None) or conf.get("spark.checkpoint.dir", None)
    if not path:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        path = jdir.get() if jdir.isDefined() else None
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for staged tables")
        path = tempfile.mkdtemp(prefix="stratus-work-")
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared work folder for one job run."""
    return f"{shared_work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
