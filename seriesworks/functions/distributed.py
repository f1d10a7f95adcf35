"""Fleet-wide aggregates whose groups can be arbitrarily large: exact quantiles and suffix sums.

The groups are large but few (measures, partitions), so what is kept per group is broadcast to the rows: a join on such
a key would otherwise send a third of all rows to one task. A plain ``percentile`` keeps every value of a group in one task, and a running sum over one group's window
runs in one task too; over a whole fleet a single group may hold billions of rows. These versions split the work:

* ``exact_quantiles`` first brackets each wanted rank with an approximate quantile sketch (mergeable, partially
  aggregated), then collects only the values strictly inside the bracket, whose number is bounded by the
  sketch's rank error (about 6 n / accuracy), plus counts of everything below and at the bracket ends.
  Groups of at most ``accuracy`` rows are collected whole, which is equally bounded.
* ``suffix_sums`` (sums over all rows whose order value is >= the row's) is a two-level scan: rows are cut into
  ``buckets`` ranges by sketch quantiles of the order value; a window runs inside each bucket, and a window over
  the small table of bucket totals adds everything above.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ACCURACY = 10000


def _probe(q: float, delta: float) -> tuple[float, float]:
    return max(0.0, q - delta), min(1.0, q + delta)


def exact_quantiles(df: DataFrame, group_cols: list[str], value_col: str, qs: list[float],
                    names: list[str] | None = None, accuracy: int = ACCURACY) -> DataFrame:
    """Quantiles by linear interpolation between order statistics (position q(n-1)), nulls ignored.

    Returns one row per group with columns ``names`` (default ``q<i>``) and ``n`` (non-null values).
    """
    names = names or [f"q{i}" for i in range(len(qs))]
    delta = 3.0 / accuracy
    probes: list[float] = []
    for q in qs:
        probes.extend(_probe(q, delta))
    v = F.col(value_col)
    stats = (df.filter(v.isNotNull()).groupBy(*group_cols)
             .agg(F.count(v).alias("_n"), F.percentile_approx(v, probes, accuracy).alias("_p")))
    small = F.col("_n") <= accuracy
    cols = []
    for i in range(len(qs)):
        cols.append(F.when(small, F.lit(float("-inf"))).otherwise(F.col("_p")[2 * i]).alias(f"_lo{i}"))
        cols.append(F.when(small, F.lit(float("inf"))).otherwise(F.col("_p")[2 * i + 1]).alias(f"_hi{i}"))
    brackets = stats.select(*group_cols, "_n", *cols)
    joined = df.filter(v.isNotNull()).select(*group_cols, value_col).join(F.broadcast(brackets), group_cols)
    aggs = [F.first("_n").alias("_n")]
    for i in range(len(qs)):
        lo, hi = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        aggs += [F.first(lo).alias(f"_lo{i}"), F.first(hi).alias(f"_hi{i}"),
                 F.count(F.when(v < lo, 1)).alias(f"_below{i}"),
                 F.count(F.when(v == lo, 1)).alias(f"_eqlo{i}"),
                 F.count(F.when((v == hi) & (hi != lo), 1)).alias(f"_eqhi{i}"),
                 F.sort_array(F.collect_list(F.when((v > lo) & (v < hi), v))).alias(f"_mid{i}")]
    agg = joined.groupBy(*group_cols).agg(*aggs)

    def at_rank(i: int, k):
        below, eqlo = F.col(f"_below{i}"), F.col(f"_eqlo{i}")
        mid, eqhi = F.col(f"_mid{i}"), F.col(f"_eqhi{i}")
        m = F.size(mid)
        missed = F.raise_error(F.lit(f"a quantile of {value_col} lies outside its bracket")).cast("double")
        return (F.when(k < below, missed)
                .when(k < below + eqlo, F.col(f"_lo{i}"))
                .when(k < below + eqlo + m, F.element_at(mid, (k - below - eqlo + 1).cast("int")))
                .when(k < below + eqlo + m + eqhi, F.col(f"_hi{i}"))
                .otherwise(missed))

    out = []
    for i, q in enumerate(qs):
        pos = F.lit(float(q)) * (F.col("_n") - 1)
        k_lo, k_hi = F.floor(pos), F.ceil(pos)
        frac = pos - k_lo
        v_lo, v_hi = at_rank(i, k_lo), at_rank(i, k_hi)
        out.append((v_lo + (v_hi - v_lo) * frac).alias(names[i]))
    return agg.select(*group_cols, *out, F.col("_n").alias("n"))


def suffix_sums(df: DataFrame, group_cols: list[str], order_col: str, sum_cols: list[str],
                buckets: int = 1024, accuracy: int = ACCURACY) -> DataFrame:
    """Adds ``<c>_ge`` for each of ``sum_cols``: the sum of ``c`` over rows of the same group whose ``order_col``
    is greater than or equal to the row's."""
    g = list(group_cols) or ["_all"]
    d = df if group_cols else df.withColumn("_all", F.lit(0))
    fracs = [i / buckets for i in range(1, buckets)]
    bounds = d.groupBy(*g).agg(F.percentile_approx(order_col, fracs, accuracy).alias("_b"))
    d = d.join(F.broadcast(bounds), g).withColumn("_bk", F.size(F.filter("_b", lambda b: b < F.col(order_col)))).drop("_b")
    inner = Window.partitionBy(*g, "_bk").orderBy(F.col(order_col).desc()).rangeBetween(Window.unboundedPreceding, 0)
    for c in sum_cols:
        d = d.withColumn(f"_in_{c}", F.sum(c).over(inner))
    totals = d.groupBy(*g, "_bk").agg(*[F.sum(c).alias(f"_t_{c}") for c in sum_cols])
    above_w = Window.partitionBy(*g).orderBy(F.col("_bk").desc()).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*g, "_bk", *[F.coalesce(F.sum(f"_t_{c}").over(above_w), F.lit(0)).alias(f"_up_{c}")
                                        for c in sum_cols])
    d = d.join(F.broadcast(totals), g + ["_bk"])
    for c in sum_cols:
        d = d.withColumn(f"{c}_ge", F.col(f"_in_{c}") + F.col(f"_up_{c}")).drop(f"_in_{c}", f"_up_{c}")
    d = d.drop("_bk")
    return d if group_cols else d.drop("_all")
