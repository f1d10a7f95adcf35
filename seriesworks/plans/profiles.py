"""Score profiles kept by day: counts, maxima and quantile sketches that answer for any period without the scores."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesworks.functions.text import application_of
from seriesworks.operators import scores as sc
from seriesworks.session import run_folder
from seriesworks.sources.tables import read_table

# Size of a sketch: a quantile is off by well under 1 % of the scores, however many days are merged.
SKETCH = 1000
QUANTILES = {"p95": 0.95, "p75": 0.75, "p50": 0.5}


def daily_profiles(scores: DataFrame) -> DataFrame:
    """One row per application and day with scores: their number, the highest, and a sketch of all. The latest model run
    counts for each hour; null and NaN scores are left out."""
    latest = sc.latest_scores(scores).filter(F.col("score").isNotNull() & ~F.isnan("score"))
    return latest.groupBy(application_of("asset").alias("application"), F.to_date("ts").alias("day")).agg(
        F.count("*").alias("n"), F.max("score").alias("max_score"), F.kll_sketch_agg_double("score", F.lit(SKETCH)).alias("sketch"))


def profiles_of(daily: DataFrame) -> DataFrame:
    """The daily profiles put together by day, month and over all history."""

    def merged(grain: str, start: Column, *by: Column) -> DataFrame:
        found = daily.groupBy("application", *by).agg(start.alias("start"), F.sum("n").alias("n"), F.max("max_score").alias("max_score"),
                                                      F.kll_merge_agg_double("sketch", F.lit(SKETCH)).alias("sketch"))
        quantiles = [F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in QUANTILES.items()]
        return found.select("application", F.lit(grain).alias("grain"), "start", "n", "max_score", *quantiles)

    month = F.trunc("day", "month")
    return (merged("day", F.min("day"), F.col("day")).unionByName(merged("month", F.min(month), month))
            .unionByName(merged("all", F.min("day"))))


def score_profile_history(spark: SparkSession, data_dir: str, previous_dir: str | None = None,
                          out_dir: str | None = None) -> DataFrame:
    """Profiles of the scores of each machine type by day, month and over all history, from one stored profile a day.

    Daily profiles go to the new folder ``out_dir`` (one of this run if not given). ``previous_dir`` is that of an earlier run:
    only days with scores of a later model run are then made anew, and the others are taken over.
    """
    out_dir = out_dir or run_folder(spark)
    scores = read_table(spark, data_dir, "model_scores")
    if previous_dir:
        last = spark.read.parquet(os.path.join(previous_dir, "run")).first()["model_run"]
        days = scores.filter(F.col("model_run") > last).select(F.to_date("ts").alias("day")).distinct()
        kept = spark.read.parquet(os.path.join(previous_dir, "daily")).join(F.broadcast(days), "day", "left_anti")
        again = scores.withColumn("day", F.to_date("ts")).join(F.broadcast(days), "day", "left_semi")
        daily = kept.unionByName(daily_profiles(again))
    else:
        daily = daily_profiles(scores)
    daily.write.parquet(os.path.join(out_dir, "daily"))
    scores.agg(F.max("model_run").alias("model_run")).write.parquet(os.path.join(out_dir, "run"))
    return profiles_of(spark.read.parquet(os.path.join(out_dir, "daily")))
