"""Names and default parameters shared by the operators.

The defaults are the settings the pipeline ships with; every operator also takes them as keyword arguments.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Measures with a special role in cleaning and feature engineering (sheet titles of the exports).
SPEED = "Speed"
FREQUENCY = "Motor Supply Frequency"
CONDITION = "Bearing Condition"

# Annotation kinds that the pipeline acts on.
ANOMALY = "ANOMALY"
IGNORE = "IGNORE"
KINDS = (ANOMALY, IGNORE)

# Partition names of a split.
PARTITIONS = ("train", "val", "test")


@dataclass(frozen=True)
class IngestParams:
    cut_off_date: str = "01-7-21"  # day first: 1 July 2021
    asset_timezone: int = 0  # hours from UTC of the readings
    annotation_timezone: int = 8  # hours from UTC of the annotators


@dataclass(frozen=True)
class CleanParams:
    outlier_window: int = 5
    outlier_threshold: float = 99999.0
    gap_threshold: int = 48
    impute_window: int = 48
    impute_min_periods: int = 1
    impute_centered: bool = True
    condition_fill: float = -1.0


@dataclass(frozen=True)
class FeatureParams:
    min_data_points: int = 24
    statistical_window: int = 24


@dataclass(frozen=True)
class ModelParams:
    lookback: int = 336
    lookahead: int = 0
    n_components: int = 8
    threshold: float = 0.5
    n_estimators: int = 2
    max_samples: int = 256
    max_features: float | int = 1  # a whole number counts features, a fraction is a share of them
    seed: int = 42
    terminating_recall: float = 0.4
    max_fpr: float = 0.2
    test_size: float = 0.2


@dataclass(frozen=True)
class Settings:
    ingest: IngestParams = field(default_factory=IngestParams)
    clean: CleanParams = field(default_factory=CleanParams)
    features: FeatureParams = field(default_factory=FeatureParams)
    model: ModelParams = field(default_factory=ModelParams)


DEFAULTS = Settings()
