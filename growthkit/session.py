"""Session helpers: building a session and locating the shared work folder.

Jobs that write tables, checkpoint lineage or keep streaming state put their
files under the folder the cluster names in ``spark.checkpoint.dir``: a
shared, fault-tolerant location every executor can reach.  Only a local
session without that setting (a test, a laptop) gets a fresh temporary
folder instead; a cluster session without it is refused, because a
machine-local folder does not survive the loss of the machine.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

_APP_FOLDER = "growthkit"


def build_session(master: str | None = None, app_name: str = "growthkit",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session configured for the reports: UTC days, adaptive execution with skew handling, no UI.

    Shuffle partitions start high and adaptive execution coalesces them to
    about 256 MB each, so one setting serves a test table and a large
    cluster; skewed join partitions (for example one account holding many
    rows) are split at run time.  Scans read files in 256 MB splits.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
        "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """Base folder for this library's tables, checkpoints and stream state.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  When
    neither is set, a local session gets a new temporary folder, which also
    becomes its checkpoint folder; a cluster session raises.
    """
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None)
    if not base:
        current = sc.getCheckpointDir()
        if current:
            base = os.path.dirname(current.rstrip("/"))
    if not base:
        if not _is_local(spark):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        base = tempfile.mkdtemp(prefix="growthkit-")
        sc.setCheckpointDir(base)
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under :func:`shared_dir` for this library's own files."""
    return "/".join([shared_dir(spark), _APP_FOLDER, *parts])


def fingerprint(*values: object) -> str:
    """Short stable hash of some values, used to key folders by their inputs."""
    h = hashlib.sha1("\x1f".join(map(str, values)).encode("utf-8"))
    return h.hexdigest()[:12]
