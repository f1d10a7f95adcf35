"""Sensor readings: validation, measure-name normalisation, de-duplication across export files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesworks.functions.text import file_range_dates, trim_ws
from seriesworks.functions.times import seconds_between


def normalised(raw: DataFrame) -> DataFrame:
    """Rows with a reading time; sheet title trimmed to the measure name; NaN values as null."""
    return (raw.filter(F.col("ts").isNotNull())
            .withColumn("measure", trim_ws("measure"))
            .withColumn("value", F.when(F.isnan("value"), F.lit(None).cast("double")).otherwise(F.col("value"))))


def quarantined(raw: DataFrame) -> DataFrame:
    """Rows that cannot be placed in time (null ``ts``)."""
    return raw.filter(F.col("ts").isNull())


def combine_files(raw: DataFrame) -> DataFrame:
    """All export files of each machine stacked into one long series, duplicates kept, with each file's range."""
    start, end = file_range_dates("source_file")
    return (normalised(raw)
            .select("asset", "source_file", "measure", "sheet_row", "ts", "value", "received_at",
                    start.alias("file_start"), end.alias("file_end")))


def combine_measures(raw: DataFrame, measures: list[str]) -> DataFrame:
    """The sheets of each export file side by side: one row per reading time, one column per measure. Where a sheet
    repeats a time, its first row counts."""
    first = normalised(raw).groupBy("asset", "source_file", "ts", "measure").agg(
        F.min(F.struct("sheet_row", "value"))["value"].alias("value"))
    return first.groupBy("asset", "source_file", "ts").pivot("measure", measures).agg(F.first("value"))


def known_measures(readings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Adds ``known_measure``: the measure is listed in the (fixed, small) measure catalogue."""
    names = F.broadcast(catalog.select(F.col("measure").alias("_m")).distinct().withColumn("_known", F.lit(True)))
    return (readings.join(names, readings["measure"] == names["_m"], "left")
            .withColumn("known_measure", F.coalesce(F.col("_known"), F.lit(False)))
            .drop("_m", "_known"))


def ingest_readings(raw: DataFrame, catalog: DataFrame, partitions: int | None = None) -> DataFrame:
    """One clean reading per (asset, measure, ts).

    Within an export file a repeated (asset, measure, ts) counts once, the lowest sheet row winning; across files
    the value is the mean of the files' non-null values and ``n_sources`` counts the files. The raw rows are
    hash-partitioned once on (asset, measure, ts); both aggregations then run without another exchange, and the key
    includes the time, so a machine that reports far more often than the rest still spreads over all tasks. Both keep
    every key in memory; ``partitions`` sets into how many parts a large table is cut for that.
    """
    rows = normalised(raw).select("asset", "measure", "ts", "source_file", "sheet_row", "value")
    keys = ["asset", "measure", "ts"]
    per_file = ((rows.repartition(partitions, *keys) if partitions else rows.repartition(*keys))
                .groupBy("asset", "measure", "ts", "source_file")
                .agg(F.min_by("value", "sheet_row").alias("value")))
    merged = (per_file.groupBy("asset", "measure", "ts")
              .agg(F.avg("value").alias("value"), F.count("source_file").cast("int").alias("n_sources")))
    return known_measures(merged, catalog).select("asset", "measure", "ts", "value", "n_sources", "known_measure")


def late_arrival_report(raw: DataFrame, late_after_s: int = 86400) -> DataFrame:
    """Per machine and day of reading: rows, rows received more than a day late, the largest lag, negative lags."""
    lag = seconds_between("ts", "received_at")
    return (raw.filter(F.col("ts").isNotNull())
            .select("asset", F.to_date("ts").alias("day"), lag.alias("lag"))
            .groupBy("asset", "day")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count(F.when(F.col("lag") > late_after_s, 1)).alias("n_late"),
                 F.max("lag").cast("bigint").alias("max_lag_s"),
                 F.count(F.when(F.col("lag") < 0, 1)).alias("n_negative")))
