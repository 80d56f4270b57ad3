"""Session helpers and the shared work folder.

Jobs that store tables, models or streaming checkpoints write them below the
folder the cluster names in ``spark.checkpoint.dir``.  Each Python process
gets its own run folder beneath it, so a job never overwrites or deletes
what an earlier run left behind.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import threading
import time
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from shopcast.sources.schemas import SCHEMAS

_RUN_ID = time.strftime("%Y%m%d-%H%M%S") + "-" + uuid.uuid4().hex[:8]
_LOCK = threading.Lock()
_LOCAL_ROOT: dict[str, str] = {}


def build_session(master: str = "local[*]", app_name: str = "shopcast",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    AQE stays on so that small aggregated sides become broadcast joins at run
    time, skewed shuffle partitions are split, and tiny partitions coalesce.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Without that setting, a session in local mode works in one private folder
    per process.  On a cluster the setting is required, because a machine-local
    folder would not be visible to other executors.
    """
    with _LOCK:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
                raise RuntimeError(
                    "spark.checkpoint.dir must name a shared folder when running on a cluster")
            if "path" not in _LOCAL_ROOT:
                _LOCAL_ROOT["path"] = tempfile.mkdtemp(prefix="shopcast-")
            root = _LOCAL_ROOT["path"]
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")


def run_dir(spark: SparkSession, *parts: str) -> str:
    """A path inside this process's run folder under the shared root."""
    return "/".join([shared_root(spark), "shopcast", _RUN_ID, *parts])


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new path for each call, so a result never overwrites one still being read."""
    return run_dir(spark, *parts, uuid.uuid4().hex[:12])


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A path that later jobs with the same shared root find again."""
    return "/".join([shared_root(spark), "shopcast", *parts])


def dataset_tag(spark: SparkSession, data_dir: str) -> str:
    """A short, path-safe name for the present content of a folder of input tables.

    It changes when a retail table's files, their sizes or their change times
    do.  Only the file listing is read.
    """
    base = re.sub(r"[^A-Za-z0-9_.-]", "_", os.path.basename(data_dir.rstrip("/"))) or "data"
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(data_dir)
             .select("path", "length", "modificationTime")
             .where(F.col("path").rlike(f"/({'|'.join(SCHEMAS)})[.](parquet|csv)")))
    state = files.agg(F.count(F.lit(1)).alias("n"),
                      F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("x")).first()
    digest = hashlib.sha1(f"{data_dir.rstrip('/')} {state.n} {state.x}".encode()).hexdigest()[:16]
    return f"{base}-{digest}"
