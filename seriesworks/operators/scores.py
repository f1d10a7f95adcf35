"""Hourly anomaly scores: latest model run, flooring, binarising, daily roll-up, score profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesworks.functions.distributed import exact_quantiles
from seriesworks.functions.times import add_hours


def binarize(score: Column | str, threshold: float = 0.5) -> Column:
    """0 below the threshold, 1 at or above it, null for a null score."""
    s = F.col(score) if isinstance(score, str) else score
    return F.when(s.isNull(), F.lit(None).cast("int")).when(s < threshold, 0).otherwise(1).cast("int")


def floored(score: Column | str, operating: str = "operating") -> Column:
    """Score forced to 0 in hours when the machine was not operating."""
    s = F.col(score) if isinstance(score, str) else score
    return F.when(F.col(operating) == 0, F.lit(0.0)).otherwise(s.cast("double"))


def latest_scores(scores: DataFrame) -> DataFrame:
    """Per (asset, ts) the row of the latest model run (run names sort by date); a hash aggregate per hour."""
    best = F.max_by(F.struct("score", "operating", "model_run"), "model_run")
    return (scores.groupBy("asset", "ts").agg(best.alias("_r"))
            .select("asset", "ts", F.col("_r.score").alias("score"), F.col("_r.operating").alias("operating"),
                    F.col("_r.model_run").alias("model_run")))


def binarize_scores(scores: DataFrame, threshold: float = 0.5) -> DataFrame:
    return scores.select("asset", "ts", "model_run", "score", binarize("score", threshold).alias("pred"))


def floor_non_operating(scores: DataFrame, threshold: float = 0.5) -> DataFrame:
    s = floored("score")
    return scores.select("asset", "ts", "model_run", "operating", s.alias("score_floored"),
                         binarize(s, threshold).alias("pred"))


def daily_report(latest: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Daily mean of the floored hourly scores per machine, and the daily prediction."""
    d = latest.select("asset", F.to_date("ts").alias("day"), floored("score").alias("score"))
    agg = d.groupBy("asset", "day").agg(F.avg("score").alias("mean_score"), F.count(F.lit(1)).alias("n_hours"),
                                        F.count("score").alias("n_scored"))
    return agg.select("asset", "day", "mean_score", binarize("mean_score", threshold).alias("prediction"),
                      "n_hours", "n_scored")


def inference_report(latest: DataFrame, threshold: float = 0.5, lookahead: int = 0) -> DataFrame:
    """Hourly prediction table: floored score, prediction, operating state, end of the forecast window."""
    s = floored("score")
    return latest.select("asset", "ts", s.alias("score"), binarize(s, threshold).alias("pred"), "operating",
                         add_hours("ts", lookahead).alias("forecast_window_end"))


def append_predictions(series: DataFrame, latest: DataFrame, threshold: float = 0.5, lookahead: int = 0) -> DataFrame:
    """The rows of ``series`` with score and prediction of their hour, null where there is none. With a ``lookahead`` they
    speak of a window to come: the columns are named for it and its end is added."""
    s = floored("score")
    tail = "_window" if lookahead else ""
    predictions = latest.select("asset", "ts", s.alias(f"predicted_anomaly_score{tail}"),
                                binarize(s, threshold).alias(f"predicted_anomaly{tail}"))
    out = series.join(predictions, ["asset", "ts"], "left")
    return out.withColumn("forecast_window_end", add_hours("ts", lookahead)) if lookahead else out


def error_profile(scored: DataFrame, partition: str = "partition") -> DataFrame:
    """Maximum and 95/75/50 % quantiles of the scores per partition, exact, without one task per partition."""
    q = exact_quantiles(scored, [partition], "score", [0.95, 0.75, 0.5], ["p95", "p75", "p50"])
    mx = scored.groupBy(partition).agg(F.max("score").alias("max_score"))
    return q.join(F.broadcast(mx), partition).select(partition, "max_score", "p95", "p75", "p50", "n")


def approx_score_quantiles(latest: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per machine sketch quantiles of the non-null scores (rank error at most n / accuracy)."""
    s = latest.filter(F.col("score").isNotNull())
    return (s.groupBy("asset")
            .agg(F.count("score").alias("n"), F.percentile_approx("score", [0.5, 0.95, 0.99], accuracy).alias("_p"))
            .select("asset", "n", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p95"),
                    F.col("_p")[2].alias("p99")))


def site_daily_alerts(daily: DataFrame, registry: DataFrame) -> DataFrame:
    """Per site and day: machines with a daily row, those predicted anomalous, and their sorted names."""
    sites = registry.select("asset", "site")
    d = daily.join(sites, "asset", "left")
    return (d.groupBy("site", "day")
            .agg(F.count(F.lit(1)).alias("n_machines"),
                 F.count(F.when(F.col("prediction") == 1, 1)).alias("n_alerts"),
                 F.sort_array(F.collect_list(F.when(F.col("prediction") == 1, F.col("asset")))).alias("alerted")))
