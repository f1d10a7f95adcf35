"""Reading the input tables of a data folder by name, and series stored by machine."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = ("sensor_readings", "annotations", "asset_registry", "split_manifest", "model_scores", "measure_catalog")


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table, ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def save_by_machine(series: DataFrame, table: str, folder: str, buckets: int) -> DataFrame:
    """Store hourly series in ``folder`` as the new table ``table`` of the session's catalogue, and return that table.

    Each of the ``buckets`` holds whole machines in order of time, so that later jobs over a machine's hours shuffle nothing.
    Meant for series on the hourly grid, of which no machine has many times more than another.
    """
    (series.repartition(buckets, "asset").write.bucketBy(buckets, "asset").sortBy("asset", "measure", "ts")
     .option("path", folder).saveAsTable(table))
    return series.sparkSession.table(table)


def save_report(report: DataFrame, out_dir: str | None, name: str) -> DataFrame:
    """``report`` written to the new folder ``name`` under ``out_dir`` and read back; unchanged if ``out_dir`` is None."""
    if out_dir is None:
        return report
    path = os.path.join(out_dir, name)
    report.write.parquet(path)
    return report.sparkSession.read.parquet(path)
