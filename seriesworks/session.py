"""Spark session settings the library expects, and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Session options the operators rely on: UTC session time, adaptive execution with skew splitting.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Window vectors are wide (look-back hours x measures); small Arrow batches keep Python memory bounded.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "512",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "seriesworks",
                  extra: dict | None = None, driver_memory: str = "12g") -> SparkSession:
    """A session with the recommended settings (for tests, benchmarks and local runs)."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.driver.memory"] = driver_memory
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_folder(spark: SparkSession) -> str | None:
    """The folder that all executors see (``spark.checkpoint.dir``), if the session names one."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return folder.rstrip("/") if folder else None


def run_folder(spark: SparkSession) -> str:
    """A path that no other run uses, for tables that one run writes and reads back."""
    folder = shared_folder(spark)
    if not folder:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors can reach")
        folder = tempfile.mkdtemp(prefix="run-")
    return f"{folder}/runs/{uuid.uuid4().hex}"


# Readings a task may hold. They repeat the names of few machines, measures and files and so are many times smaller in a
# shuffle than in memory: partitions sized by their bytes would take gigabytes each. Whole machines spread unevenly, and the
# windows over them keep a sorted copy of the task's rows for each order that they need, so such tasks get fewer.
READINGS_PER_TASK = 250_000
ROWS_PER_TASK = 50_000
# For a shuffle into more partitions than this Spark sorts what a task has read in memory: of raw readings, millions of rows.
# So they get no more until a task would hold the second number of them.
UNSORTED_PARTITIONS = 200
MOST_READINGS_PER_TASK = 2_000_000


def partitions_for(rows: DataFrame, rows_per_task: int | None = None, most_per_task: int | None = None) -> int | None:
    """How many partitions ``rows`` need: the session's number of shuffle partitions, and more for a large table. None for a
    table that one task could hold, which Spark may cut as it likes.

    With ``most_per_task`` tasks get up to that many rows where this saves sorting them for the shuffle."""
    count = rows.count()
    needed = -(-count // (rows_per_task or ROWS_PER_TASK))
    if most_per_task:
        needed = min(needed, max(UNSORTED_PARTITIONS, -(-count // most_per_task)))
    return max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), needed) if needed > 1 else None


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once for several later uses, cutting its lineage where the session allows it.

    With a shared checkpoint folder (``spark.checkpoint.dir``) the rows are written there as a parquet table and
    read back: one pass computes them, a lost executor does not force the upstream plan to run again, and later
    scans keep column pruning and filter pushdown. Without one they are persisted in memory and on local disk,
    and Spark recomputes lost blocks from the lineage.
    """
    spark = df.sparkSession
    folder = shared_folder(spark)
    if folder:
        path = f"{folder}/tables/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return spark.read.parquet(path)
    return df.persist(StorageLevel.MEMORY_AND_DISK)
