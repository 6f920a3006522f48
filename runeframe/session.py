"""Session and shared-storage helpers."""

from __future__ import annotations

import tempfile
import uuid
from math import ceil

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
#: Rows of a few numbers each that a file of a stored table should hold.
FILE_ROWS = 20_000


def build_session(master: str = "local[*]", app: str = "runeframe", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for: AQE with partition coalescing (down to
    64 KB partitions, so small shuffles still use every core) and skew-join splitting, UTC session
    time, Arrow transfer for the few pandas steps, no web UI."""
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        # Coalesce small shuffles toward one partition per core rather than into one task: a
        # shuffle of a few hundred KB often feeds a CPU-heavy step (gram or pair generation).
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "64k")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables, read from ``spark.checkpoint.dir``.

    On a cluster the setting must name storage every executor can reach, so an unset value is an
    error there. In local mode (one machine) an unset value is filled with a fresh temporary folder.
    """
    value = spark.conf.get(CHECKPOINT_CONF, None)
    if value:
        return value.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
    value = tempfile.mkdtemp(prefix="runeframe-")
    spark.conf.set(CHECKPOINT_CONF, value)
    spark.sparkContext.setCheckpointDir(value + "/rdd")
    return value


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder for one run's output."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def files_for(rows: int) -> int:
    """Files for a table of so many narrow rows."""
    return max(1, ceil(rows / FILE_ROWS))


def pin(df: DataFrame, files: int | None = None) -> DataFrame:
    """Materialize ``df`` with a reliable checkpoint under the shared folder, cutting its lineage.
    Used where a plan reads the same data twice and both reads must see identical partitions.

    A table has a file for each partition. ``files`` is the most it gets: partitions are joined for it,
    without a shuffle. Every new file costs a request or, in a local folder, a process started to set
    its permissions, so a small table should not have one for each partition of the shuffle before it."""
    if files is not None:
        df = df.coalesce(files)
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir(df.sparkSession) + "/rdd")
    return df.checkpoint(eager=True)
