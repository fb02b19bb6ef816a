"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

WORK_DIR_KEY = "spark.checkpoint.dir"

#: Where PySpark's own defaults put checkpoints.
BUNDLED_DIR = "/tmp/checkpoints"


def build_session(master: str | None = None, app_name: str = "lifecycle-analytics",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with adaptive execution on and the UI off.

    On a cluster, leave ``master`` unset so spark-submit decides, and let
    adaptive execution coalesce shuffle partitions.
    """
    builder = (SparkSession.builder.appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true"))
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


_LOCAL_DIRS: dict[str, str] = {}


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and published tables.

    It is read from ``spark.checkpoint.dir``.  Only a local-mode session
    without that setting gets a temporary folder of its own (one per
    application); a cluster session without it is an error, because a
    machine-local folder would be invisible to executors and lost with the
    machine.  The session's RDD checkpoint folder is set under it if unset.
    """
    sc = spark.sparkContext
    base = sc.getConf().get(WORK_DIR_KEY, None)
    if not base:
        try:
            base = spark.conf.get(WORK_DIR_KEY, None)
        except Exception:
            base = None
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {WORK_DIR_KEY} to a folder shared by the cluster")
        base = _LOCAL_DIRS.get(sc.applicationId)
        if base is None:
            base = tempfile.mkdtemp(prefix="lifecycle-work-")
            _LOCAL_DIRS[sc.applicationId] = base
    elif base.removeprefix("file:").rstrip("/") == BUNDLED_DIR and not sc.master.startswith("local"):
        raise RuntimeError(f"{WORK_DIR_KEY} is PySpark's default {BUNDLED_DIR}, which each machine has "
                           "for itself; set it to a folder shared by the cluster")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base.rstrip("/")
