"""Session helpers: a sensible local session and a shared work folder.

Jobs that cut lineage or keep streaming state write under the folder the
cluster names in ``spark.checkpoint.dir``. Only a local session without that
setting gets a fresh temporary folder; a cluster session without it is an
error, since a machine-local folder is not visible to executors.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
LISTING_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def local_session(app_name: str = "approxframe", cores: int | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A local session tuned for small data: AQE on, UTC clock, no web UI."""
    n = cores or os.cpu_count() or 1
    builder = (
        SparkSession.builder.master(f"local[{n}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or n))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.forceDeleteTempCheckpointLocation", "false")
    )
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting one only for a local session."""
    sc = spark.sparkContext
    configured = sc.getConf().get(CHECKPOINT_KEY, None)
    if not configured:
        try:
            configured = spark.conf.get(CHECKPOINT_KEY)
        except Exception:
            configured = None
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured
    current = sc.getCheckpointDir()
    if current:
        # setCheckpointDir appends a per-application folder; its parent is the base.
        base = current.rstrip("/").rsplit("/", 1)[0]
        spark.conf.set(CHECKPOINT_KEY, base)
        return base
    if not _is_local(spark):
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set: a cluster session needs a shared folder for "
            "checkpoints and intermediate tables")
    base = tempfile.mkdtemp(prefix="approxframe-ckpt-")
    sc.setCheckpointDir(base)
    spark.conf.set(CHECKPOINT_KEY, base)
    return base


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one run of a job."""
    base = ensure_checkpoint_dir(spark)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def shared_listing(spark: SparkSession) -> Iterator[None]:
    """Let readers made in this block list many paths with one task per core.

    Spark starts a task for every path, up to 10,000, and starting a task costs far more than listing a file.
    """
    before = spark.conf.get(LISTING_KEY)
    spark.conf.set(LISTING_KEY, str(min(int(before), spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(LISTING_KEY, before)
