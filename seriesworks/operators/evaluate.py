"""Evaluation of hourly predictions against annotated truth: pointwise and by overlapping episodes.

The hourly inputs have one row per (asset, ts) with 0/1 columns ``truth`` and ``pred``. Episodes (runs of 1s) are
found with windows over each machine's hours, which are bounded by the time span; episode matching needs no
pairwise join, since an expected run overlaps an observed run exactly when one of its hours is predicted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesworks.config import ANOMALY
from seriesworks.functions.distributed import suffix_sums
from seriesworks.functions.stats import f1_of, safe_ratio
from seriesworks.functions.times import add_hours, seconds_between
from seriesworks.operators.labels import flag_in_intervals
from seriesworks.operators.scores import floored

METRICS = ("pointwise_recall", "pointwise_f1", "pointwise_fpr", "overlap_recall", "overlap_f1", "overlap_fpr")


def truth_and_pred(latest: DataFrame, intervals: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Hourly truth from ANOMALY intervals and prediction at ``threshold``, both 0 when not operating."""
    d = flag_in_intervals(latest, intervals.filter(F.col("kind") == ANOMALY), "truth")
    idle = F.col("operating") == 0
    pred = F.when(F.col("score") >= threshold, 1).otherwise(0)
    return (d.withColumn("truth", F.when(idle, 0).otherwise(F.col("truth")).cast("int"))
            .withColumn("pred", F.when(idle, 0).otherwise(pred).cast("int")))


def confusion_counts(hours: DataFrame, keys: list[str]) -> DataFrame:
    t, p = F.col("truth") == 1, F.col("pred") == 1
    return hours.groupBy(*keys).agg(F.count(F.when(t & p, 1)).alias("tp"), F.count(F.when(~t & p, 1)).alias("fp"),
                                    F.count(F.when(t & ~p, 1)).alias("fn"), F.count(F.when(~t & ~p, 1)).alias("tn"))


def pointwise_metrics(hours: DataFrame, keys: list[str] = ["asset"]) -> DataFrame:
    """Per key: hour counts, recall and F1 (0 on zero division), false-positive rate (null without negatives)."""
    c = confusion_counts(hours, keys)
    recall = safe_ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    precision = safe_ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    fpr = F.when(F.col("fp") + F.col("tn") == 0, F.lit(None).cast("double")).otherwise(
        F.col("fp") / (F.col("fp") + F.col("tn")))
    return c.select(*keys, "tp", "fp", "fn", "tn", recall.alias("recall"), f1_of(precision, recall).alias("f1"),
                    fpr.alias("fpr"))


def with_runs(hours: DataFrame, keys: list[str] = ["asset"]) -> DataFrame:
    """Adds ``idx`` (0-based hour index per key in ts order) and run numbers ``t_run``/``p_run`` of truth and pred."""
    w = Window.partitionBy(*keys).orderBy("ts")
    d = hours.withColumn("idx", F.row_number().over(w) - 1)
    for col, run in (("truth", "t_run"), ("pred", "p_run")):
        starts = (F.col(col) == 1) & (F.coalesce(F.lag(col).over(w), F.lit(0)) != 1)
        d = d.withColumn(run, F.sum(starts.cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return d


def runs_of(indexed: DataFrame, col: str, run: str, keys: list[str]) -> DataFrame:
    other = "pred" if col == "truth" else "truth"
    return (indexed.filter(F.col(col) == 1).groupBy(*keys, run)
            .agg(F.min("idx").alias("start_idx"), (F.max("idx") + 1).alias("end_idx"),
                 F.min("ts").alias("start_ts"), F.max("ts").alias("last_ts"),
                 F.max(other).alias("hit"),
                 F.min(F.when(F.col(other) == 1, F.col("idx"))).alias("first_hit_idx")))


def label_segments(hours: DataFrame, keys: list[str] = ["asset"]) -> DataFrame:
    """Half-open index ranges of the runs of 1s of truth and pred per key."""
    d = with_runs(hours, keys)
    out = []
    for col, run in (("truth", "t_run"), ("pred", "p_run")):
        out.append(runs_of(d, col, run, keys).select(*keys, F.lit(col).alias("series"), "start_idx", "end_idx",
                                                    "start_ts", "last_ts"))
    return out[0].unionByName(out[1]).withColumn("start_idx", F.col("start_idx").cast("bigint")).withColumn(
        "end_idx", F.col("end_idx").cast("bigint"))


def _episode_tables(hours: DataFrame, keys: list[str]):
    d = with_runs(hours, keys)
    expected = runs_of(d, "truth", "t_run", keys)
    observed = runs_of(d, "pred", "p_run", keys)
    n = hours.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return d, expected, observed, n


def overlap_confusion(hours: DataFrame, keys: list[str] = ["asset"]) -> DataFrame:
    """Per key: expected runs detected (tp) or missed (fn), observed runs matching nothing (fp)."""
    _, expected, observed, n = _episode_tables(hours, keys)
    e = expected.groupBy(*keys).agg(F.count(F.when(F.col("hit") == 1, 1)).alias("tp"),
                                    F.count(F.when(F.col("hit") == 0, 1)).alias("fn"))
    o = observed.groupBy(*keys).agg(F.count(F.when(F.col("hit") == 0, 1)).alias("fp"))
    out = n.join(e, keys, "left").join(o, keys, "left")
    return out.select(*keys, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("tp", "fn", "fp")])


def _ranges(hours: DataFrame, keys: list[str]):
    d, expected, observed, n = _episode_tables(hours, keys)
    # The observed run holding the first predicted hour of each detected expected run.
    first_obs = (d.filter(F.col("pred") == 1).select(*keys, F.col("idx").alias("first_hit_idx"), "p_run")
                 .join(observed.select(*keys, "p_run", F.col("start_idx").alias("o_start"),
                                       F.col("end_idx").alias("o_end")), keys + ["p_run"]))
    detected = (expected.filter(F.col("hit") == 1).join(first_obs, keys + ["first_hit_idx"])
                .select(*keys, F.least("start_idx", "o_start").alias("start"),
                        F.greatest("end_idx", "o_end").alias("end")))
    missed = expected.filter(F.col("hit") == 0).select(*keys, F.col("start_idx").alias("start"),
                                                       F.col("end_idx").alias("end"))
    false = observed.filter(F.col("hit") == 0).select(*keys, F.col("start_idx").alias("start"),
                                                      F.col("end_idx").alias("end"))
    return detected.unionByName(missed).unionByName(false), n


def overlap_true_negatives(hours: DataFrame, keys: list[str] = ["asset"]) -> DataFrame:
    """Uncovered stretches between the episode ranges of each key (1 when there are no ranges)."""
    ranges, n = _ranges(hours, keys)
    w = Window.partitionBy(*keys).orderBy("start", "end")
    r = (ranges.withColumn("_prev", F.coalesce(F.lag("end").over(w), F.lit(0)))
         .withColumn("_last", F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("start"), F.desc("end")))))
    per = r.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_ranges"),
                               F.count(F.when(F.col("start") > F.col("_prev"), 1)).alias("_gaps"),
                               F.max(F.when(F.col("_last") == 1, F.col("end"))).alias("_end"))
    out = n.join(per, keys, "left")
    tn = F.when(F.col("n_ranges").isNull(), F.lit(1)).otherwise(
        F.col("_gaps") + F.when(F.col("_end") != F.col("n"), 1).otherwise(0))
    return out.select(*keys, F.coalesce("n_ranges", F.lit(0)).cast("bigint").alias("n_ranges"),
                      tn.cast("bigint").alias("tn"))


def overlap_metrics(hours: DataFrame, keys: list[str] = ["asset"]) -> DataFrame:
    """Episode-level recall, F1 and false-positive rate per key, each 0 on zero division."""
    c = overlap_confusion(hours, keys).join(overlap_true_negatives(hours, keys), keys)
    recall = safe_ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    precision = safe_ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    fpr = safe_ratio(F.col("fp"), F.col("fp") + F.col("tn"))
    return c.select(*keys, recall.alias("recall"), f1_of(precision, recall).alias("f1"), fpr.alias("fpr"))


def evaluation_table(hours: DataFrame, keys: list[str] = ["partition", "asset"]) -> DataFrame:
    """Six metrics per key, and whether the key has any true anomaly."""
    pw = pointwise_metrics(hours, keys).select(*keys, F.col("recall").alias("pointwise_recall"),
                                               F.col("f1").alias("pointwise_f1"), F.col("fpr").alias("pointwise_fpr"))
    ov = overlap_metrics(hours, keys).select(*keys, F.col("recall").alias("overlap_recall"),
                                             F.col("f1").alias("overlap_f1"), F.col("fpr").alias("overlap_fpr"))
    anom = hours.groupBy(*keys).agg((F.max("truth") == 1).alias("has_anomaly"))
    return pw.join(ov, keys).join(anom, keys).select(*keys, *METRICS, "has_anomaly")


def _long_metrics(table: DataFrame) -> DataFrame:
    pairs = [F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in METRICS]
    return table.select("partition", "asset", "has_anomaly", F.explode(F.array(*pairs)).alias("_m")).select(
        "partition", "asset", "has_anomaly", "_m.metric", "_m.value")


def partition_summary(table: DataFrame) -> DataFrame:
    """Mean and sample deviation of each metric per partition (recall/F1 over anomalous machines only)."""
    long = _long_metrics(table)
    used = F.col("metric").endswith("fpr") | F.col("has_anomaly")
    v = F.when(used, F.col("value"))
    agg = long.groupBy("partition", "metric").agg(
        F.coalesce(F.avg(v), F.lit(0.0)).alias("mean"), F.coalesce(F.stddev_samp(v), F.lit(0.0)).alias("std"))
    counts = table.groupBy("partition").agg(F.count(F.lit(1)).alias("n_assets"),
                                            F.count(F.when(F.col("has_anomaly"), 1)).alias("n_anomalous"))
    return agg.join(counts, "partition").select("partition", "metric", "mean", "std", "n_assets", "n_anomalous")


def top_bottom_assets(table: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` best and worst machines per partition and metric (rank 1 most extreme, ties by asset)."""
    long = _long_metrics(table)
    eligible = (F.col("metric").endswith("fpr") | F.col("has_anomaly")) & F.col("value").isNotNull()
    d = long.filter(eligible).withColumn("end", F.explode(F.array(F.lit("top"), F.lit("bottom"))))
    ascending = (F.col("end") == "top") == F.col("metric").endswith("fpr")
    d = d.withColumn("_key", F.when(ascending, F.col("value")).otherwise(-F.col("value")))
    w = Window.partitionBy("partition", "metric", "end").orderBy("_key", "asset")
    return (d.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= n)
            .select("partition", "metric", "end", "rank", "asset", "value"))


def _grid_index(score: F.Column) -> F.Column:
    """Largest integer k with k / 10 <= score (exact under floating point)."""
    k0 = F.floor(score * 10)
    return (F.when((k0 + 1) / 10.0 <= score, k0 + 1).when(k0 / 10.0 > score, k0 - 1).otherwise(k0)).cast("bigint")


def threshold_sweep(hours: DataFrame, terminating_recall: float = 0.4) -> DataFrame:
    """Pooled recall, F1 and false-positive rate of ``score >= t`` for every candidate t.

    Candidates are the distinct scores rounded to one decimal, without the lowest and highest. Hours are counted
    once into a histogram over the 0.1 grid, candidates are added as empty grid rows, and one suffix sum over the
    grid gives TP and FP for every candidate at once.
    """
    h = hours.filter(F.col("score").isNotNull())
    active = F.col("operating") != 0
    hist = (h.filter(active).withColumn("k", _grid_index(F.col("score")))
            .groupBy("k").agg(F.count(F.when(F.col("truth") == 1, 1)).alias("pos"),
                              F.count(F.when(F.col("truth") != 1, 1)).alias("neg"))
            .withColumn("cand", F.lit(False)))
    rounded = h.select(F.bround("score", 1).alias("t")).distinct()
    ends = rounded.agg(F.min("t").alias("_lo"), F.max("t").alias("_hi")).withColumn("_one", F.lit(1))
    cands = (rounded.withColumn("_one", F.lit(1)).join(F.broadcast(ends), "_one")
             .filter((F.col("t") > F.col("_lo")) & (F.col("t") < F.col("_hi")))
             .select(F.round(F.col("t") * 10).cast("bigint").alias("k"), "t"))
    grid = hist.withColumn("t", F.lit(None).cast("double")).unionByName(
        cands.withColumn("pos", F.lit(0)).withColumn("neg", F.lit(0)).withColumn("cand", F.lit(True)))
    sums = suffix_sums(grid, [], "k", ["pos", "neg"])
    totals = h.agg(F.count(F.when(F.col("truth") == 1, 1)).alias("P"),
                   F.count(F.when(F.col("truth") != 1, 1)).alias("N")).withColumn("_one", F.lit(1))
    d = sums.filter("cand").withColumn("_one", F.lit(1)).join(F.broadcast(totals), "_one")
    tp, fp = F.col("pos_ge"), F.col("neg_ge")
    recall = safe_ratio(tp, F.col("P"))
    precision = safe_ratio(tp, tp + fp)
    fpr = F.when(F.col("N") == 0, F.lit(None).cast("double")).otherwise(fp / F.col("N"))
    out = d.select(F.col("t").alias("threshold"), recall.alias("recall"), f1_of(precision, recall).alias("f1"),
                   fpr.alias("fpr"))
    return out.filter(F.col("recall") >= terminating_recall)


def best_threshold(sweep: DataFrame, max_fpr: float = 0.2, default: float = 0.5) -> DataFrame:
    """Highest recall with fpr <= ``max_fpr``, lowest threshold on ties; the default threshold if none qualifies."""
    spark = sweep.sparkSession
    ok = sweep.filter(F.col("fpr") <= max_fpr).withColumn("is_default", F.lit(False))
    fallback = spark.createDataFrame([(float(default), None, None, None, True)],
                                     "threshold double, recall double, f1 double, fpr double, is_default boolean")
    both = ok.select("threshold", "recall", "f1", "fpr", "is_default").unionByName(fallback)
    return both.orderBy(F.col("is_default").asc(), F.col("recall").desc(), F.col("threshold").asc()).limit(1)


def precision_recall_curve(hours: DataFrame, partition: str = "partition") -> DataFrame:
    """Precision and recall of ``score >= t`` at every distinct score t, per partition."""
    h = hours.filter(F.col("score").isNotNull())
    hist = h.groupBy(partition, "score").agg(F.count(F.when(F.col("truth") == 1, 1)).alias("pos"),
                                            F.count(F.when(F.col("truth") != 1, 1)).alias("neg"))
    sums = suffix_sums(hist, [partition], "score", ["pos", "neg"])
    totals = h.groupBy(partition).agg(F.count(F.when(F.col("truth") == 1, 1)).alias("P"))
    d = sums.join(F.broadcast(totals), partition)
    tp, fp = F.col("pos_ge"), F.col("neg_ge")
    return d.select(partition, F.col("score").alias("threshold"), safe_ratio(tp, tp + fp).alias("precision"),
                    safe_ratio(tp, F.col("P")).alias("recall"))


def spans(series: DataFrame, keys: list[str], time_col: str, value_col: str) -> DataFrame:
    """Time spans of runs of 1s: from the run's first time to the time of the next row (or its last time)."""
    w = Window.partitionBy(*keys).orderBy(time_col)
    v = F.col(value_col) == 1
    starts = v & (F.coalesce(F.lag(value_col).over(w), F.lit(0)) != 1)
    d = (series.withColumn("_next", F.lead(time_col).over(w))
         .withColumn("_run", F.sum(F.coalesce(starts, F.lit(False)).cast("int")).over(
             w.rowsBetween(Window.unboundedPreceding, 0))))
    return (d.filter(v).groupBy(*keys, "_run")
            .agg(F.min(time_col).alias("start_ts"),
                 F.max_by(F.coalesce(F.col("_next"), F.col(time_col)), time_col).alias("end_ts"))
            .drop("_run"))


def anomaly_spans(hours: DataFrame, daily: DataFrame) -> DataFrame:
    """Spans of annotated and predicted anomalies per machine: hourly truth and pred, daily prediction."""
    hourly = hours.select("asset", F.lit("hourly").alias("source"),
                          F.explode(F.array(F.struct(F.lit("truth").alias("series"), F.col("truth").alias("v")),
                                            F.struct(F.lit("pred").alias("series"), F.col("pred").alias("v")))
                                    ).alias("_s"), "ts").select("asset", "source", "_s.series", "ts", "_s.v")
    days = daily.select("asset", F.lit("daily").alias("source"), F.lit("prediction").alias("series"),
                        F.col("day").cast("timestamp_ntz").alias("ts"), F.col("prediction").alias("v"))
    both = hourly.unionByName(days)
    return spans(both, ["asset", "source", "series"], "ts", "v").select("asset", "source", "series", "start_ts",
                                                                        "end_ts")


def alert_lead_times(episodes: DataFrame, predictions: DataFrame, hours: int = 24) -> DataFrame:
    """For each annotated episode whether the model warned of it, and how many hours before its start.

    Alerts count from ``hours`` before the start to the end of the episode. ``outcome`` is early, late (only after the
    start), missed, or unscored. Rows meet by machine and day, so that a machine's hours spread over many tasks.
    """
    since = add_hours("start_ts", -hours)
    days = episodes.select("annotation_id", F.col("asset").alias("_a"), since.alias("_since"), F.col("end_ts").alias("_until"),
                           F.explode(F.sequence(F.to_date(since), F.to_date("end_ts"))).alias("_day"))
    scored = predictions.filter(F.col("pred").isNotNull()).select("asset", "ts", "pred", F.to_date("ts").alias("_on"))
    inside = ((F.col("asset") == F.col("_a")) & (F.col("_on") == F.col("_day")) & (F.col("ts") >= F.col("_since"))
              & (F.col("ts") <= F.col("_until")))
    found = scored.join(days, inside).groupBy("annotation_id").agg(
        F.count("*").alias("n_scored"), F.min(F.when(F.col("pred") == 1, F.col("ts"))).alias("first_alert_ts"))
    d = episodes.select("annotation_id", "asset", "start_ts", "end_ts").join(found, "annotation_id", "left")
    first = F.col("first_alert_ts")
    outcome = (F.when(F.col("n_scored").isNull(), "unscored").when(first.isNull(), "missed")
               .when(first < F.col("start_ts"), "early").otherwise("late"))
    return d.select("annotation_id", "asset", "start_ts", "end_ts", F.coalesce("n_scored", F.lit(0)).alias("n_scored"),
                    "first_alert_ts", (seconds_between(first, "start_ts") / 3600).alias("lead_hours"), outcome.alias("outcome"))
