"""Spark session settings and the shared work folder."""

from __future__ import annotations

import logging
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

# Settings every job relies on: UTC session time, adaptive execution with
# skew-join splitting and runtime broadcast conversion, no web UI.  A 1 MiB
# file-open cost lets scans of tables made of a few small files spread over
# all cores; on large tables the per-core share of bytes sets the split size.
DEFAULT_CONF = {
    "spark.sql.files.openCostInBytes": str(1 << 20),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app: str = "caretrail",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with :data:`DEFAULT_CONF` applied."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for k, v in settings.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A cluster names it; where it is unset (a local run or a test) a fresh
    folder is created and registered as the checkpoint directory.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = tempfile.mkdtemp(prefix="caretrail-")
        log.warning("spark.checkpoint.dir is unset; using %s", root)
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint root for one run's tables."""
    root = checkpoint_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")
