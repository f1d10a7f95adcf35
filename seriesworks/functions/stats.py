"""Quantile and ratio expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def linear_quantiles(col: Column | str, qs: list[float]) -> Column:
    """Exact quantiles by linear interpolation between order statistics, nulls ignored (array result)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.percentile(c, F.array(*[F.lit(float(q)) for q in qs]))


def nonzero_or_one(spread: Column) -> Column:
    """A spread of zero (or null) replaced by one, so scaling never divides by zero."""
    return F.when((spread == 0) | spread.isNull(), F.lit(1.0)).otherwise(spread)


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, 0 when den is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den)


def f1_of(precision: Column, recall: Column) -> Column:
    return F.when((precision + recall) == 0, F.lit(0.0)).otherwise(2 * precision * recall / (precision + recall))
