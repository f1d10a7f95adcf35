"""Entry points over a data folder: each job takes ``(spark, data_dir)`` and returns its result DataFrame."""
