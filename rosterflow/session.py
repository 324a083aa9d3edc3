"""Session and work-area helpers.

Jobs write backups, new table versions and extracts.  Where the caller does not
name a location, they go below the folder the cluster names in
``spark.checkpoint.dir``, one fresh sub-folder per run, so that runs never
collide and nothing is written to a machine-local folder on a cluster.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


# Settings the jobs are sized for.  Shuffles start wide and AQE coalesces
# them to about the advisory size at run time, so the same settings serve a
# laptop and a thousand executors; skewed join partitions are split.
SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "rosterflow", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the jobs rely on; settings the cluster already made are kept."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    for key, value in SCALE_SETTINGS.items():
        if key == "spark.ui.enabled":
            continue
        if spark.conf.get(key, None) in (None, ""):
            spark.conf.set(key, value)
    initial = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    if spark.conf.get(initial, None) in (None, ""):
        # Wide enough for large inputs on this cluster; AQE merges what turns out small.
        spark.conf.set(initial, str(max(200, 8 * spark.sparkContext.defaultParallelism)))
    if shuffle_partitions:
        spark.conf.set("spark.sql.shuffle.partitions", str(shuffle_partitions))
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a local one only in local mode.

    The folder comes from ``spark.checkpoint.dir``.  When it is unset and the
    session runs in local mode (tests, a laptop), a fresh folder under the
    system temporary area is used; on a cluster an unset value is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="rosterflow-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def checkpoint_and_free(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and delete the shuffle files it was made from, which nothing needs any more."""
    ensure_checkpoint_dir(df.sparkSession)
    key, conf = "spark.sql.classic.shuffleDependency.fileCleanup.enabled", df.sparkSession.conf
    before = conf.get(key, "false")
    conf.set(key, "true")
    try:
        return df.select("*").checkpoint()
    finally:
        conf.set(key, before)


def work_root(spark: SparkSession) -> str:
    """Shared folder for job outputs: the configured checkpoint folder's parent setting."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = ensure_checkpoint_dir(spark)
    return configured.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, not yet existing folder for one run of ``job``."""
    ensure_checkpoint_dir(spark)
    return f"{work_root(spark)}/rosterflow-runs/{job}/{uuid.uuid4().hex}"
