"""Train / validation / test assignment: stratified by machine type, chronological per machine, or from a manifest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesworks.functions.text import application_of


def quotas(n: Column, test_size: float) -> tuple[Column, Column]:
    """How many of an application's ``n`` machines are for test and for validation.

    Fewer than 3 all train; else ceil(n t) test and, of the remaining m, none if m < 2, else ceil(m t / (1 - t)) validation.
    """
    n_test = F.when(n < 3, 0).otherwise(F.ceil(n * F.lit(test_size)))
    left = n - n_test
    n_val = F.when((n < 3) | (left < 2), 0).otherwise(F.ceil(left * F.lit(test_size / (1 - test_size))))
    return n_test, n_val


def split_by_asset(assets: DataFrame, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Stratified split of machines by application with fixed quotas and a seeded, repeatable choice.

    The numbers are those of :func:`quotas`; the rest train. Machines are ordered by a seeded hash within their application;
    the quotas are computed per application, not collected.
    """
    d = assets.select("asset").distinct().withColumn("application", application_of("asset"))
    by_app = Window.partitionBy("application")
    d = (d.withColumn("_n", F.count(F.lit(1)).over(by_app))
         .withColumn("_r", F.row_number().over(by_app.orderBy(F.xxhash64(F.lit(seed), "asset"), "asset"))))
    n_test, n_val = quotas(F.col("_n"), test_size)
    part = (F.when(F.col("_r") <= n_test, "test").when(F.col("_r") <= n_test + n_val, "val").otherwise("train"))
    return d.select("asset", "application", part.alias("partition"))


def split_by_time(hours: DataFrame, test_size: float = 0.2) -> DataFrame:
    """Chronological split of each machine's hours: the last ceil(n t) test, the last ceil(m t/(1-t)) of the rest
    validation, the others train."""
    ratio = test_size / (1 - test_size)
    w = Window.partitionBy("asset")
    d = (hours.withColumn("_n", F.count(F.lit(1)).over(w))
         .withColumn("_r", F.row_number().over(w.orderBy("ts"))))
    n = F.col("_n")
    n_test = F.ceil(n * F.lit(test_size))
    m = n - n_test
    n_val = F.ceil(m * F.lit(ratio))
    part = F.when(F.col("_r") > m, "test").when(F.col("_r") > m - n_val, "val").otherwise("train")
    return d.select("asset", "ts", part.alias("partition"))


def follow_split(assets: DataFrame, manifest: DataFrame) -> DataFrame:
    """Partition of each machine from a saved manifest (null for machines it does not list)."""
    d = assets.select("asset").distinct()
    return d.join(manifest.select("asset", "partition"), "asset", "left").select(
        "asset", application_of("asset").alias("application"), "partition")


def extend_split(assets: DataFrame, manifest: DataFrame, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """The saved split with the machines that have come in since; every earlier assignment stays.

    ``status`` is kept, new or retired (no readings any more). New machines, in the order of a seeded hash, fill up test and
    then validation until kept and new machines of their application have the numbers of :func:`quotas`; the rest train.
    """
    has = assets.select("asset").distinct().withColumn("_has", F.lit(True))
    d = manifest.select("asset", "partition").join(has, "asset", "full").withColumn("application", application_of("asset"))
    status = F.when(F.col("partition").isNull(), "new").when(F.col("_has").isNull(), "retired").otherwise("kept")
    d = d.withColumn("status", status)
    by_app = Window.partitionBy("application")
    n_test, n_val = quotas(F.count_if(F.col("status") != "retired").over(by_app), test_size)
    kept = {p: F.count_if((F.col("status") == "kept") & (F.col("partition") == p)).over(by_app) for p in ("test", "val")}
    d = d.withColumns({"_test": F.greatest(n_test - kept["test"], F.lit(0)), "_val": F.greatest(n_val - kept["val"], F.lit(0)),
                       "_r": F.row_number().over(Window.partitionBy("application", "status").orderBy(
                           F.xxhash64(F.lit(seed), "asset"), "asset"))})
    placed = (F.when(F.col("_r") <= F.col("_test"), "test").when(F.col("_r") <= F.col("_test") + F.col("_val"), "val")
              .otherwise("train"))
    return d.select("asset", "application", F.coalesce("partition", placed).alias("partition"), "status")


def listed_without_readings(assets: DataFrame, manifest: DataFrame) -> DataFrame:
    """Machines in the manifest that have no readings."""
    return manifest.join(assets.select("asset").distinct(), "asset", "left_anti")


def missing_from_manifest(assets: DataFrame, manifest: DataFrame) -> DataFrame:
    """Machines with readings that the manifest does not list (left out of training)."""
    return assets.select("asset").distinct().join(manifest.select("asset"), "asset", "left_anti")
