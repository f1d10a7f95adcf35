"""Continuous ingest of sensor exports into the clean readings table.

Export rows land as parquet files in a landing folder, in the order they are received. Structured Streaming adds them to a
table of received rows, in which rows without a reading time lie apart. Its checkpoint and the sink's own log see to it that
a restart loses no row and adds none twice, however late rows are.

``read_clean_readings`` gives the clean table as of now. ``save_clean_readings``, run on a schedule, writes it as a new table
for readers that do not need the latest minutes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seriesworks.sources.readings import ingest_readings

# Column layout of the raw export rows as they land.
READINGS_SCHEMA = ("asset string, source_file string, measure string, sheet_row int, ts timestamp_ntz, "
                   "value double, received_at timestamp_ntz")


def start_readings_stream(spark: SparkSession, landing: str, table_dir: str, checkpoint: str,
                          schema: str = READINGS_SCHEMA, available_now: bool = False,
                          processing_time: str = "1 minute", max_files_per_trigger: int | None = None
                          ) -> StreamingQuery:
    """Start the continuous ingest of the export rows landing under ``landing``.

    ``checkpoint`` holds the stream's progress; starting again with the same folder resumes after the last
    committed batch. ``available_now`` processes what has landed and stops (for scheduled runs).
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    rows = reader.parquet(landing).withColumn("has_time", F.col("ts").isNotNull().cast("int"))
    writer = (rows.writeStream.format("parquet").partitionBy("has_time")
              .option("path", table_dir).option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)).start()


def _received(spark: SparkSession, table_dir: str, has_time: int) -> DataFrame:
    rows = spark.read.schema(f"{READINGS_SCHEMA}, has_time int").parquet(table_dir)
    return rows.filter(F.col("has_time") == has_time).drop("has_time")


def read_clean_readings(spark: SparkSession, table_dir: str, catalog: DataFrame) -> DataFrame:
    """The clean readings, one per (asset, measure, ts), of everything the stream has taken in."""
    return ingest_readings(_received(spark, table_dir, 1), catalog)


def read_quarantine(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rows set aside because they have no reading time."""
    return _received(spark, table_dir, 0)


def save_clean_readings(spark: SparkSession, table_dir: str, catalog: DataFrame, out_dir: str) -> None:
    """Write the clean readings of everything taken in so far to the new folder ``out_dir``."""
    read_clean_readings(spark, table_dir, catalog).write.parquet(out_dir)
