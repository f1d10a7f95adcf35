"""Every job with a SQL statement of its result is compared row for row with DuckDB on the small tables."""

from __future__ import annotations

import os

import pytest

from table_rows import assert_same_rows, data_root, duck
from seriesworks.plans import cleaning, evaluation, features, ingest, reference_sql, scoring, windows

JOBS = {
    "ingest_readings": (ingest.ingest_readings, reference_sql.INGEST_READINGS),
    "combine_files": (ingest.combine_files, reference_sql.COMBINE_FILES),
    "late_arrival_report": (ingest.late_arrival_report, reference_sql.LATE_ARRIVAL_REPORT),
    "annotations_scan": (ingest.annotations_scan, reference_sql.ANNOTATIONS_SCAN),
    "annotation_tz_shift": (ingest.annotation_tz_shift, reference_sql.ANNOTATION_TZ_SHIFT),
    "ingest_annotations": (ingest.ingest_annotations, reference_sql.INGEST_ANNOTATIONS),
    "upsert_annotations": (ingest.upsert_annotations, reference_sql.UPSERT_ANNOTATIONS),
    "asset_catalog": (ingest.asset_catalog, reference_sql.ASSET_CATALOG),
    "asset_name": (ingest.asset_name, reference_sql.ASSET_NAME),
    "extract_application": (ingest.extract_application, reference_sql.EXTRACT_APPLICATION),
    "label_intervals": (ingest.label_intervals, reference_sql.LABEL_INTERVALS),
    "ignore_filter": (ingest.ignore_filter, reference_sql.IGNORE_FILTER),
    "cutoff_filter": (ingest.cutoff_filter, reference_sql.CUTOFF_FILTER),
    "label_readings": (ingest.label_readings, reference_sql.LABEL_READINGS),
    "annotation_out_of_range": (ingest.annotation_out_of_range, reference_sql.ANNOTATION_OUT_OF_RANGE),
    "keep_features": (cleaning.keep_features, reference_sql.KEEP_FEATURES),
    "negatives_to_null": (cleaning.negatives_to_null, reference_sql.NEGATIVES_TO_NULL),
    "resample_hourly": (cleaning.resample_hourly, reference_sql.RESAMPLE_HOURLY),
    "outliers_to_null": (cleaning.outliers_to_null, reference_sql.OUTLIERS_TO_NULL),
    "split_long_gaps": (cleaning.split_long_gaps, reference_sql.SPLIT_LONG_GAPS),
    "drop_incomplete": (cleaning.drop_incomplete, reference_sql.DROP_INCOMPLETE),
    "null_when_idle": (cleaning.null_when_idle, reference_sql.NULL_WHEN_IDLE),
    "forward_fill": (cleaning.forward_fill, reference_sql.FORWARD_FILL),
    "impute_centered": (cleaning.impute_centered, reference_sql.IMPUTE_CENTERED),
    "impute_trailing": (cleaning.impute_trailing, reference_sql.IMPUTE_TRAILING),
    "fill_constant": (cleaning.fill_constant, reference_sql.FILL_CONSTANT),
    "round_half_even": (cleaning.round_half_even, reference_sql.ROUND_HALF_EVEN),
    "clean_series": (cleaning.clean_series, reference_sql.CLEAN_SERIES),
    "normal_only": (cleaning.normal_only, reference_sql.NORMAL_ONLY),
    "split_training_series": (cleaning.split_training_series, reference_sql.SPLIT_TRAINING_SERIES),
    "series_range_tag": (cleaning.series_range_tag, reference_sql.SERIES_RANGE_TAG),
    "quality_report": (cleaning.quality_report, reference_sql.QUALITY_REPORT),
    "scale_robust": (features.scale_robust, reference_sql.SCALE_ROBUST),
    "scale_minmax": (features.scale_minmax, reference_sql.SCALE_MINMAX),
    "scale_standard": (features.scale_standard, reference_sql.SCALE_STANDARD),
    "fit_scalers": (features.fit_scalers, reference_sql.FIT_SCALERS),
    "apply_scaler": (features.apply_scaler, reference_sql.APPLY_SCALER),
    "variable_speed_flag": (features.variable_speed_flag, reference_sql.VARIABLE_SPEED_FLAG),
    "operating_flag": (features.operating_flag, reference_sql.OPERATING_FLAG),
    "drop_non_operating": (features.drop_non_operating, reference_sql.DROP_NON_OPERATING),
    "one_hot_application": (features.one_hot_application, reference_sql.ONE_HOT_APPLICATION),
    "engineer_features": (features.engineer_features, reference_sql.ENGINEER_FEATURES),
    "split_by_time": (features.split_by_time, reference_sql.SPLIT_BY_TIME),
    "follow_split": (features.follow_split, reference_sql.FOLLOW_SPLIT),
    "min_length_filter": (windows.min_length_filter, reference_sql.MIN_LENGTH_FILTER),
    "binarize_score": (scoring.binarize_score, reference_sql.BINARIZE_SCORE),
    "floor_non_operating": (scoring.floor_non_operating, reference_sql.FLOOR_NON_OPERATING),
    "daily_report": (scoring.daily_report, reference_sql.DAILY_REPORT),
    "inference_report": (scoring.inference_report, reference_sql.INFERENCE_REPORT),
    "error_profile": (scoring.error_profile, reference_sql.ERROR_PROFILE),
    "site_daily_alerts": (scoring.site_daily_alerts, reference_sql.SITE_DAILY_ALERTS),
    "pointwise_metrics": (evaluation.pointwise_metrics, reference_sql.POINTWISE_METRICS),
    "label_segments": (evaluation.label_segments, reference_sql.LABEL_SEGMENTS),
    "overlap_confusion": (evaluation.overlap_confusion, reference_sql.OVERLAP_CONFUSION),
    "overlap_true_negatives": (evaluation.overlap_true_negatives, reference_sql.OVERLAP_TRUE_NEGATIVES),
    "overlap_metrics": (evaluation.overlap_metrics, reference_sql.OVERLAP_METRICS),
    "evaluate_scores": (evaluation.evaluate_scores, reference_sql.EVALUATE_SCORES),
    "partition_summary": (evaluation.partition_summary, reference_sql.PARTITION_SUMMARY),
    "top_bottom_assets": (evaluation.top_bottom_assets, reference_sql.TOP_BOTTOM_ASSETS),
    "threshold_sweep": (evaluation.threshold_sweep, reference_sql.THRESHOLD_SWEEP),
    "best_threshold": (evaluation.best_threshold, reference_sql.BEST_THRESHOLD),
    "precision_recall_curve": (evaluation.precision_recall_curve, reference_sql.PRECISION_RECALL_CURVE),
    "relabel_with_new_sheet": (ingest.relabel_with_new_sheet, reference_sql.RELABEL_WITH_NEW_SHEET),
    "alert_lead_time": (evaluation.alert_lead_time, reference_sql.ALERT_LEAD_TIME),
    "sensor_drift": (features.sensor_drift, reference_sql.SENSOR_DRIFT),
    "anomaly_spans": (evaluation.anomaly_spans, reference_sql.ANOMALY_SPANS),
}

FOLDERS = [f for f in os.environ.get("TEST_SQL_FOLDERS", "sf0.001,odd").split(",") if f]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, name, folder):
    path = os.path.join(data_root(), folder)
    job, sql = JOBS[name]
    assert_same_rows(job(spark, path), duck(path), sql)
