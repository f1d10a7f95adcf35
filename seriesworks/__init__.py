"""seriesworks: time-series operators for fleets of sensor-equipped machines, built on Spark DataFrames.

Every operator is a DataFrame-to-DataFrame function over built-in Spark expressions and window functions, so a
whole fleet runs as one distributed plan. Entry points that read the raw tables live in ``seriesworks.plans``.
"""

__all__ = ["config", "session"]
