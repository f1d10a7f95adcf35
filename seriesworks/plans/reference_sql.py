"""Reference SQL (DuckDB dialect) stating what the jobs compute, over the input tables as views of their names.

The statements are independent restatements used to test the Spark jobs on small data; they are written for
clarity, not speed. Shared stages are common table expressions composed below.
"""

from __future__ import annotations

TRIM = r"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


def _trim(x: str) -> str:
    return TRIM.format(x=x)


def _secs(cell: str) -> str:
    c = _trim(cell)
    return (f"(CASE WHEN {cell} IS NULL THEN 0 WHEN regexp_full_match({c}, '\\d+') THEN CAST({c} AS INTEGER) * 3600 "
            f"ELSE CAST(split_part({c}, ':', 1) AS INTEGER) * 3600 + CAST(split_part({c}, ':', 2) AS INTEGER) * 60 "
            f"+ coalesce(TRY_CAST(split_part({c}, ':', 3) AS INTEGER), 0) END)")


# Clean long readings: one row per (asset, measure, ts).
READINGS_CTE = f"""
valid AS (
  SELECT asset, {_trim('measure')} AS measure, ts, source_file, sheet_row,
         CASE WHEN isnan(value) THEN NULL ELSE value END AS value
  FROM sensor_readings WHERE ts IS NOT NULL),
per_file AS (
  SELECT asset, measure, ts, source_file, value FROM valid
  QUALIFY row_number() OVER (PARTITION BY asset, measure, ts, source_file ORDER BY sheet_row) = 1),
readings AS (
  SELECT asset, measure, ts, avg(value) AS value, CAST(count(*) AS INTEGER) AS n_sources,
         measure IN (SELECT measure FROM measure_catalog) AS known_measure
  FROM per_file GROUP BY asset, measure, ts)"""

# Annotation records as UTC intervals of registry machines.
RECORDS_CTE = f"""
ann AS (
  SELECT annotation_id, sheet, sheet_row, {_trim('asset')} AS typed,
         upper({_trim('description')}) AS kind,
         CAST(start_date AS TIMESTAMP) + to_seconds({_secs('start_time')}) AS start_local,
         CAST(end_date AS TIMESTAMP) + to_seconds({_secs('end_time')}) AS end_local
  FROM annotations),
reg AS (
  SELECT lower(regexp_replace(asset, '\\s+', '', 'g')) AS k, min(asset) AS reg FROM asset_registry GROUP BY 1),
recs AS (
  SELECT a.annotation_id, a.sheet, a.sheet_row, a.kind, coalesce(r.reg, a.typed) AS asset,
         r.reg IS NOT NULL AS in_fleet,
         a.start_local - INTERVAL 8 HOUR AS start_ts, a.end_local - INTERVAL 8 HOUR AS end_ts
  FROM ann a LEFT JOIN reg r ON lower(regexp_replace(a.typed, '\\s+', '', 'g')) = r.k)"""

INTERVALS_CTE = RECORDS_CTE + """,
intervals AS (
  SELECT asset, kind, start_ts, end_ts, bool_or(in_fleet) AS in_fleet, count(*) AS n_rows
  FROM recs WHERE kind IN ('ANOMALY', 'IGNORE') GROUP BY asset, kind, start_ts, end_ts)"""

LABELLED_CTE = READINGS_CTE + "," + INTERVALS_CTE + """,
cut AS (SELECT asset, max(end_ts) AS cut FROM intervals WHERE kind = 'IGNORE' GROUP BY asset),
kept AS (
  SELECT r.asset, r.measure, r.ts, r.value FROM readings r LEFT JOIN cut c ON c.asset = r.asset
  WHERE r.ts > TIMESTAMP '2021-07-01 00:00:00' AND (c.cut IS NULL OR r.ts > c.cut)),
labelled AS (
  SELECT k.*, CASE WHEN EXISTS (SELECT 1 FROM intervals i WHERE i.kind = 'ANOMALY' AND i.asset = k.asset
                                AND k.ts BETWEEN i.start_ts AND i.end_ts) THEN 1 ELSE 0 END AS anomaly
  FROM kept k)"""

HOURLY_CTE = LABELLED_CTE + """,
feats AS (
  SELECT asset, measure, ts, CASE WHEN value < 0 THEN NULL ELSE value END AS value, anomaly
  FROM labelled WHERE measure IN (SELECT measure FROM measure_catalog WHERE is_feature)),
h AS (SELECT *, date_trunc('hour', ts) AS hr FROM feats),
vals AS (SELECT asset, measure, hr, avg(value) AS value FROM h GROUP BY asset, measure, hr),
span AS (SELECT asset, min(hr) AS lo, max(hr) AS hi FROM h GROUP BY asset),
grid_h AS (SELECT asset, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hr FROM span),
grid AS (SELECT g.asset, m.measure, g.hr FROM grid_h g JOIN (SELECT DISTINCT asset, measure FROM h) m ON m.asset = g.asset),
lab AS (SELECT asset, hr, avg(anomaly) AS anomaly FROM (SELECT DISTINCT asset, ts, hr, anomaly FROM h) GROUP BY asset, hr),
resampled AS (
  SELECT g.asset, g.measure, g.hr AS ts, v.value, CAST(l.anomaly AS DOUBLE) AS anomaly
  FROM grid g LEFT JOIN vals v ON v.asset = g.asset AND v.measure = g.measure AND v.hr = g.hr
  LEFT JOIN lab l ON l.asset = g.asset AND l.hr = g.hr),
zs AS (
  SELECT *, (value - q50) / CASE WHEN q75 - q25 = 0 OR q75 - q25 IS NULL THEN 1 ELSE q75 - q25 END AS z
  FROM (SELECT *, quantile_cont(value, 0.25) OVER s AS q25, quantile_cont(value, 0.5) OVER s AS q50,
               quantile_cont(value, 0.75) OVER s AS q75
        FROM resampled WINDOW s AS (PARTITION BY asset, measure))),
outl AS (
  SELECT asset, measure, ts,
         CASE WHEN count(z) OVER f = 5 AND abs(z - quantile_cont(z, 0.5) OVER f) >= 99999 THEN NULL ELSE value END AS value,
         anomaly
  FROM zs WINDOW f AS (PARTITION BY asset, measure ORDER BY ts ROWS BETWEEN 4 PRECEDING AND CURRENT ROW))"""

SEGMENTED_CTE = HOURLY_CTE + """,
hrs AS (SELECT asset, ts, bool_or(value IS NOT NULL OR anomaly IS NOT NULL) AS is_full FROM outl GROUP BY asset, ts),
nb AS (
  SELECT *, max(CASE WHEN is_full THEN ts END) OVER (PARTITION BY asset ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev,
            min(CASE WHEN is_full THEN ts END) OVER (PARTITION BY asset ORDER BY ts ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS nxt
  FROM hrs),
kh AS (
  SELECT *, is_full AND (prev IS NULL OR date_diff('hour', prev, ts) - 1 >= 48) AS seg_start FROM nb
  WHERE is_full OR (prev IS NOT NULL AND nxt IS NOT NULL AND date_diff('hour', prev, nxt) - 1 < 48)),
sg AS (
  SELECT asset, ts, CAST(sum(CASE WHEN seg_start THEN 1 ELSE 0 END) OVER (PARTITION BY asset ORDER BY ts
         ROWS UNBOUNDED PRECEDING) - 1 AS INTEGER) AS segment_id FROM kh),
segmented AS (
  SELECT o.asset, s.segment_id, o.measure, o.ts, o.value, o.anomaly FROM outl o JOIN sg s ON s.asset = o.asset AND s.ts = o.ts)"""

CLEAN_CTE = SEGMENTED_CTE + """,
idle AS (
  SELECT asset, segment_id, measure, ts,
         CASE WHEN measure = 'Bearing Condition'
              AND max(CASE WHEN measure = 'Speed' THEN value END) OVER (PARTITION BY asset, ts) = 0 THEN NULL
              ELSE value END AS value, anomaly
  FROM segmented),
ffill AS (
  SELECT asset, segment_id, measure, ts,
         CASE WHEN measure = 'Bearing Condition' AND value IS NULL THEN last_value(value IGNORE NULLS) OVER
              (PARTITION BY asset, segment_id, measure ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
              ELSE value END AS value, anomaly
  FROM idle),
centered AS (
  SELECT asset, segment_id, measure, ts,
         CASE WHEN measure <> 'Bearing Condition' AND value IS NULL THEN avg(value) OVER c ELSE value END AS value,
         CASE WHEN anomaly IS NULL THEN avg(anomaly) OVER c ELSE anomaly END AS anomaly
  FROM ffill WINDOW c AS (PARTITION BY asset, segment_id, measure ORDER BY ts ROWS BETWEEN 24 PRECEDING AND 23 FOLLOWING)),
filled AS (
  SELECT asset, segment_id, measure, ts,
         CASE WHEN measure = 'Bearing Condition' AND value IS NULL THEN -1.0 ELSE value END AS value, anomaly
  FROM centered),
rounded AS (
  SELECT asset, segment_id, measure, ts,
         CASE WHEN measure = 'Bearing Condition' THEN round_even(value, 0) ELSE value END AS value,
         CAST(round_even(anomaly, 0) AS INTEGER) AS anomaly
  FROM filled),
clean AS (
  SELECT * FROM rounded
  QUALIFY NOT bool_or(value IS NULL OR anomaly IS NULL) OVER (PARTITION BY asset, ts))"""

LATEST_CTE = """
latest AS (
  SELECT asset, ts, score, operating, model_run FROM model_scores
  QUALIFY row_number() OVER (PARTITION BY asset, ts ORDER BY model_run DESC) = 1)"""

HOURS_CTE = LATEST_CTE + "," + INTERVALS_CTE + """,
hours AS (
  SELECT l.asset, l.ts, l.score, l.operating,
         CASE WHEN l.operating = 0 THEN 0
              WHEN EXISTS (SELECT 1 FROM intervals i WHERE i.kind = 'ANOMALY' AND i.asset = l.asset
                           AND l.ts BETWEEN i.start_ts AND i.end_ts) THEN 1 ELSE 0 END AS truth,
         CASE WHEN l.operating = 0 THEN 0 WHEN l.score >= 0.5 THEN 1 ELSE 0 END AS pred
  FROM latest l)"""


def with_(cte: str, body: str) -> str:
    return "WITH " + cte.strip() + "\n" + body


INGEST_READINGS = with_(READINGS_CTE, "SELECT * FROM readings")
COMBINE_FILES = f"""
SELECT asset, source_file, {_trim('measure')} AS measure, sheet_row, ts,
       CASE WHEN isnan(value) THEN NULL ELSE value END AS value, received_at,
       CAST(strptime(regexp_extract(source_file, '(\\d{{8}})-(\\d{{8}})(\\.[^./]*)?$', 1), '%Y%m%d') AS DATE) AS file_start,
       CAST(strptime(regexp_extract(source_file, '(\\d{{8}})-(\\d{{8}})(\\.[^./]*)?$', 2), '%Y%m%d') AS DATE) AS file_end
FROM sensor_readings WHERE ts IS NOT NULL"""
LATE_ARRIVAL_REPORT = """
SELECT asset, CAST(ts AS DATE) AS day, count(*) AS n,
       count(*) FILTER (WHERE date_diff('second', ts, received_at) > 86400) AS n_late,
       max(date_diff('second', ts, received_at)) AS max_lag_s,
       count(*) FILTER (WHERE date_diff('second', ts, received_at) < 0) AS n_negative
FROM sensor_readings WHERE ts IS NOT NULL GROUP BY asset, CAST(ts AS DATE)"""
ANNOTATIONS_SCAN = with_(RECORDS_CTE, """
SELECT annotation_id, sheet, sheet_row, typed AS asset, kind, start_local, end_local FROM ann
WHERE kind IN ('ANOMALY', 'IGNORE')""")
ANNOTATION_TZ_SHIFT = with_(RECORDS_CTE, """
SELECT annotation_id, sheet, sheet_row, typed AS asset, kind, start_local - INTERVAL 8 HOUR AS start_ts,
       end_local - INTERVAL 8 HOUR AS end_ts FROM ann WHERE kind IN ('ANOMALY', 'IGNORE')""")
INGEST_ANNOTATIONS = with_(INTERVALS_CTE, "SELECT * FROM intervals")
UPSERT_ANNOTATIONS = with_(RECORDS_CTE, """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY annotation_id ORDER BY strptime(regexp_extract(sheet, '(\\d{8})', 1), '%Y%m%d') DESC, sheet DESC, sheet_row DESC) AS rn_last,
         row_number() OVER (PARTITION BY annotation_id ORDER BY strptime(regexp_extract(sheet, '(\\d{8})', 1), '%Y%m%d'), sheet, sheet_row) AS rn_first
  FROM recs)
SELECT l.annotation_id, l.asset, l.kind, l.start_ts, l.end_ts, f.sheet AS first_sheet, l.sheet AS last_sheet,
       (SELECT count(DISTINCT (r.asset, r.kind, r.start_ts, r.end_ts)) FROM recs r WHERE r.annotation_id = l.annotation_id) > 1 AS revised
FROM ranked l JOIN ranked f ON f.annotation_id = l.annotation_id AND f.rn_first = 1 WHERE l.rn_last = 1""")
ASSET_CATALOG = """
SELECT s.asset, regexp_extract(s.asset, '[A-Za-z]+', 0) AS application, r.application AS registry_application,
       r.asset IS NOT NULL AS in_registry, s.n AS n_readings
FROM (SELECT asset, count(*) AS n FROM sensor_readings GROUP BY asset) s LEFT JOIN asset_registry r ON r.asset = s.asset"""
ASSET_NAME = """
WITH f AS (
  SELECT source_file, regexp_replace(regexp_extract(source_file, '([^/]*)$', 1), '\\.[^.]*$', '') AS stem,
         list(DISTINCT asset) AS assets
  FROM sensor_readings GROUP BY source_file)
SELECT source_file, stem, CASE WHEN strpos(stem, '_') > 0 THEN regexp_replace(stem, '_[^_]*$', '') ELSE '' END AS asset_name,
       len(assets) = 1 AND assets[1] = (CASE WHEN strpos(stem, '_') > 0 THEN regexp_replace(stem, '_[^_]*$', '') ELSE '' END) AS matches
FROM f"""
EXTRACT_APPLICATION = """
SELECT asset, regexp_extract(asset, '[A-Za-z]+', 0) AS application
FROM (SELECT asset FROM sensor_readings UNION SELECT asset FROM annotations)"""
LABEL_INTERVALS = with_(READINGS_CTE + "," + INTERVALS_CTE, """
SELECT r.asset, r.measure, r.ts, r.value,
       CASE WHEN EXISTS (SELECT 1 FROM intervals i WHERE i.kind = 'ANOMALY' AND i.asset = r.asset
                         AND r.ts BETWEEN i.start_ts AND i.end_ts) THEN 1 ELSE 0 END AS anomaly
FROM readings r""")
IGNORE_FILTER = with_(READINGS_CTE + "," + INTERVALS_CTE, """,
cut AS (SELECT asset, max(end_ts) AS cut FROM intervals WHERE kind = 'IGNORE' GROUP BY asset)
SELECT r.asset, r.measure, r.ts, r.value FROM readings r LEFT JOIN cut c ON c.asset = r.asset
WHERE c.cut IS NULL OR r.ts > c.cut""")
CUTOFF_FILTER = with_(READINGS_CTE, "SELECT asset, measure, ts, value FROM readings WHERE ts > TIMESTAMP '2021-07-01 00:00:00'")
LABEL_READINGS = with_(LABELLED_CTE, "SELECT * FROM labelled")
ANNOTATION_OUT_OF_RANGE = with_(INTERVALS_CTE, """,
span AS (SELECT asset, min(ts) AS first_ts, max(ts) AS last_ts FROM sensor_readings WHERE ts IS NOT NULL GROUP BY asset)
SELECT i.asset, i.start_ts, i.end_ts, s.first_ts, s.last_ts, i.start_ts < s.first_ts AS starts_early,
       i.end_ts > s.last_ts AS ends_late
FROM intervals i JOIN span s ON s.asset = i.asset
WHERE i.kind = 'ANOMALY' AND (i.start_ts < s.first_ts OR i.end_ts > s.last_ts)""")

KEEP_FEATURES = with_(LABELLED_CTE, """
SELECT * FROM labelled WHERE measure IN (SELECT measure FROM measure_catalog WHERE is_feature)""")
NEGATIVES_TO_NULL = with_(HOURLY_CTE, "SELECT * FROM feats")
RESAMPLE_HOURLY = with_(HOURLY_CTE, "SELECT * FROM resampled")
OUTLIERS_TO_NULL = with_(HOURLY_CTE, "SELECT * FROM outl")
SPLIT_LONG_GAPS = with_(SEGMENTED_CTE, "SELECT * FROM segmented")
DROP_INCOMPLETE = with_(SEGMENTED_CTE, """
SELECT * FROM segmented QUALIFY NOT bool_or(value IS NULL OR anomaly IS NULL) OVER (PARTITION BY asset, ts)""")
NULL_WHEN_IDLE = with_(CLEAN_CTE, "SELECT * FROM idle")
FORWARD_FILL = with_(CLEAN_CTE, "SELECT * FROM ffill")
IMPUTE_CENTERED = with_(CLEAN_CTE, "SELECT * FROM centered")
IMPUTE_TRAILING = with_(CLEAN_CTE, """
SELECT asset, segment_id, measure, ts,
       CASE WHEN measure <> 'Bearing Condition' AND value IS NULL THEN avg(value) OVER t ELSE value END AS value,
       CASE WHEN anomaly IS NULL THEN avg(anomaly) OVER t ELSE anomaly END AS anomaly
FROM ffill WINDOW t AS (PARTITION BY asset, segment_id, measure ORDER BY ts ROWS BETWEEN 48 PRECEDING AND 1 PRECEDING)""")
FILL_CONSTANT = with_(CLEAN_CTE, "SELECT * FROM filled")
ROUND_HALF_EVEN = with_(CLEAN_CTE, "SELECT * FROM rounded")
CLEAN_SERIES = with_(CLEAN_CTE, "SELECT * FROM clean")
NORMAL_ONLY = with_(CLEAN_CTE, "SELECT * FROM clean WHERE anomaly = 0")
SERIES_RANGE_TAG = with_(CLEAN_CTE, """
SELECT asset, segment_id, min(ts) AS first_ts, max(ts) AS last_ts,
       strftime(min(ts), '%Y%m%d') || '-' || strftime(max(ts), '%Y%m%d') AS tag,
       asset || '_' || strftime(min(ts), '%Y%m%d') || '-' || strftime(max(ts), '%Y%m%d') AS name
FROM clean GROUP BY asset, segment_id""")
QUALITY_REPORT = with_(CLEAN_CTE, f""",
rep AS (SELECT DISTINCT asset, {_trim('measure')} AS measure FROM sensor_readings
        WHERE {_trim('measure')} IN (SELECT measure FROM measure_catalog WHERE is_feature)),
cnt AS (SELECT asset, measure, count(*) AS n_rows, count(*) FILTER (WHERE value IS NULL) AS n_null FROM clean GROUP BY ALL)
SELECT r.asset, r.measure, coalesce(c.n_rows, 0) AS n_rows, coalesce(c.n_null, 0) AS n_null,
       r.asset NOT IN (SELECT asset FROM clean) AS empty
FROM rep r LEFT JOIN cnt c ON c.asset = r.asset AND c.measure = r.measure""")
SPLIT_TRAINING_SERIES = with_(CLEAN_CTE, """,
n AS (SELECT * FROM clean WHERE anomaly = 0),
hh AS (SELECT DISTINCT asset, segment_id, ts FROM n),
isl AS (SELECT *, date_diff('hour', TIMESTAMP '1970-01-01', ts) - row_number() OVER (PARTITION BY asset, segment_id ORDER BY ts) AS k FROM hh),
runs AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY asset, segment_id ORDER BY k) - 1 AS INTEGER) AS run_id FROM isl)
SELECT n.asset, n.segment_id, r.run_id, n.measure, n.ts, n.value FROM n JOIN runs r USING (asset, segment_id, ts)""")

SCALED_BODY = """
SELECT asset, segment_id, measure, ts, {expr} AS scaled FROM (
  SELECT *, quantile_cont(value, 0.25) OVER s AS q25, quantile_cont(value, 0.5) OVER s AS q50,
         quantile_cont(value, 0.75) OVER s AS q75, min(value) OVER s AS lo, max(value) OVER s AS hi,
         avg(value) OVER s AS mu, stddev_pop(value) OVER s AS sd
  FROM clean WINDOW s AS (PARTITION BY asset, measure))"""
SCALE_ROBUST = with_(CLEAN_CTE, SCALED_BODY.format(
    expr="(value - q50) / CASE WHEN q75 - q25 = 0 THEN 1 ELSE q75 - q25 END"))
SCALE_MINMAX = with_(CLEAN_CTE, SCALED_BODY.format(expr="CASE WHEN hi = lo THEN 0.0 ELSE (value - lo) / (hi - lo) END"))
SCALE_STANDARD = with_(CLEAN_CTE, SCALED_BODY.format(expr="CASE WHEN sd = 0 THEN 0.0 ELSE (value - mu) / sd END"))
FIT_SCALERS_CTE = CLEAN_CTE + """,
normal AS (SELECT c.*, m.partition FROM clean c JOIN split_manifest m ON m.asset = c.asset WHERE c.anomaly = 0 AND c.value IS NOT NULL),
params AS (
  SELECT 'asset' AS scope, asset, measure, quantile_cont(value, 0.5) AS center,
         CASE WHEN quantile_cont(value, 0.75) - quantile_cont(value, 0.25) = 0 THEN 1.0
              ELSE quantile_cont(value, 0.75) - quantile_cont(value, 0.25) END AS scale, count(*) AS n_rows
  FROM normal GROUP BY asset, measure
  UNION ALL
  SELECT 'global', NULL, measure, quantile_cont(value, 0.5),
         CASE WHEN quantile_cont(value, 0.75) - quantile_cont(value, 0.25) = 0 THEN 1.0
              ELSE quantile_cont(value, 0.75) - quantile_cont(value, 0.25) END, count(*)
  FROM normal WHERE partition = 'train' GROUP BY measure)"""
FIT_SCALERS = with_(FIT_SCALERS_CTE, "SELECT * FROM params")
APPLY_SCALER = with_(FIT_SCALERS_CTE, """
SELECT c.asset, c.segment_id, c.measure, c.ts,
       (c.value - coalesce(o.center, g.center)) / coalesce(o.scale, g.scale) AS scaled,
       CASE WHEN o.center IS NOT NULL THEN 'asset' WHEN g.center IS NOT NULL THEN 'global' END AS scope
FROM clean c LEFT JOIN params o ON o.scope = 'asset' AND o.asset = c.asset AND o.measure = c.measure
LEFT JOIN params g ON g.scope = 'global' AND g.measure = c.measure""")
VARIABLE_SPEED_FLAG = with_(CLEAN_CTE, """
SELECT asset, segment_id, CAST(count(*) FILTER (WHERE n > 24) > 2 AS INTEGER) AS variable_speed,
       count(*) FILTER (WHERE n > 24) AS n_values
FROM (SELECT asset, segment_id, value, count(*) AS n FROM clean
      WHERE measure = 'Motor Supply Frequency' AND value IS NOT NULL GROUP BY ALL)
GROUP BY asset, segment_id""")
OPERATING_CTE = CLEAN_CTE + """,
op AS (
  SELECT asset, segment_id, ts, max(CASE WHEN measure = 'Motor Supply Frequency' THEN value END) AS frequency
  FROM clean GROUP BY asset, segment_id, ts)"""
OPERATING_FLAG = with_(OPERATING_CTE, """
SELECT *, CASE WHEN frequency = 0 THEN 0 ELSE 1 END AS operating FROM op""")
DROP_NON_OPERATING = with_(OPERATING_CTE, """
SELECT *, 1 AS operating FROM op WHERE frequency IS NULL OR frequency <> 0""")
VOCAB_CTE = """
vocab AS (
  SELECT application, CAST(row_number() OVER (ORDER BY application) - 1 AS INTEGER) AS position
  FROM (SELECT DISTINCT regexp_extract(asset, '[A-Za-z]+', 0) AS application FROM split_manifest))"""
ONE_HOT_APPLICATION = with_(VOCAB_CTE, """
SELECT a.asset, v.application, v.position,
       CAST(regexp_extract(a.asset, '[A-Za-z]+', 0) = v.application AS INTEGER) AS is_app
FROM (SELECT DISTINCT asset FROM sensor_readings) a, vocab v""")
ENGINEER_FEATURES = with_(OPERATING_CTE + "," + VOCAB_CTE, """,
vs AS (
  SELECT asset, segment_id, CAST(count(*) FILTER (WHERE n > 24) > 2 AS INTEGER) AS variable_speed
  FROM (SELECT asset, segment_id, value, count(*) AS n FROM clean
        WHERE measure = 'Motor Supply Frequency' AND value IS NOT NULL GROUP BY ALL) GROUP BY asset, segment_id),
hour_label AS (SELECT asset, segment_id, ts, max(anomaly) AS anomaly FROM clean GROUP BY ALL)
SELECT o.asset, o.segment_id, o.ts, coalesce(v.variable_speed, 0) AS variable_speed,
       CASE WHEN o.frequency = 0 THEN 0 ELSE 1 END AS operating,
       regexp_extract(o.asset, '[A-Za-z]+', 0) AS application,
       regexp_extract(o.asset, '[A-Za-z]+', 0) IN (SELECT application FROM vocab) AS known_application,
       CASE WHEN o.frequency = 0 THEN 0 ELSE l.anomaly END AS anomaly
FROM op o JOIN hour_label l USING (asset, segment_id, ts) LEFT JOIN vs v USING (asset, segment_id)""")
SPLIT_BY_TIME = with_(CLEAN_CTE, """,
hh AS (SELECT DISTINCT asset, ts FROM clean),
r AS (SELECT *, row_number() OVER (PARTITION BY asset ORDER BY ts) AS rn, count(*) OVER (PARTITION BY asset) AS n FROM hh),
q AS (SELECT *, n - CAST(ceil(n * 0.2) AS BIGINT) AS m FROM r)
SELECT asset, ts, CASE WHEN rn > m THEN 'test' WHEN rn > m - CAST(ceil(m * 0.25) AS BIGINT) THEN 'val' ELSE 'train' END AS partition
FROM q""")
FOLLOW_SPLIT = """
SELECT a.asset, regexp_extract(a.asset, '[A-Za-z]+', 0) AS application, m.partition
FROM (SELECT DISTINCT asset FROM sensor_readings) a LEFT JOIN split_manifest m ON m.asset = a.asset"""
MIN_LENGTH_FILTER = with_(CLEAN_CTE, """
SELECT asset, segment_id, count(*) AS n_rows, count(*) >= 336 AS kept
FROM (SELECT DISTINCT asset, segment_id, ts FROM clean) GROUP BY asset, segment_id""")

BINARIZE_SCORE = """
SELECT asset, ts, model_run, score, CASE WHEN score IS NULL THEN NULL WHEN score < 0.5 THEN 0 ELSE 1 END AS pred
FROM model_scores"""
FLOOR_NON_OPERATING = """
SELECT asset, ts, model_run, operating, CASE WHEN operating = 0 THEN 0.0 ELSE score END AS score_floored,
       CASE WHEN operating = 0 THEN 0 WHEN score IS NULL THEN NULL WHEN score < 0.5 THEN 0 ELSE 1 END AS pred
FROM model_scores"""
DAILY_CTE = LATEST_CTE + """,
daily AS (
  SELECT asset, CAST(ts AS DATE) AS day, avg(CASE WHEN operating = 0 THEN 0.0 ELSE score END) AS mean_score,
         count(*) AS n_hours, count(CASE WHEN operating = 0 THEN 0.0 ELSE score END) AS n_scored
  FROM latest GROUP BY asset, CAST(ts AS DATE))"""
DAILY_REPORT = with_(DAILY_CTE, """
SELECT asset, day, mean_score, CASE WHEN mean_score IS NULL THEN NULL WHEN mean_score < 0.5 THEN 0 ELSE 1 END AS prediction,
       n_hours, n_scored FROM daily""")
INFERENCE_REPORT = with_(LATEST_CTE, """
SELECT asset, ts, CASE WHEN operating = 0 THEN 0.0 ELSE score END AS score,
       CASE WHEN operating = 0 THEN 0 WHEN score IS NULL THEN NULL WHEN score < 0.5 THEN 0 ELSE 1 END AS pred,
       operating, ts AS forecast_window_end FROM latest""")
ERROR_PROFILE = with_(LATEST_CTE, """
SELECT m.partition, max(l.score) AS max_score, quantile_cont(l.score, 0.95) AS p95, quantile_cont(l.score, 0.75) AS p75,
       quantile_cont(l.score, 0.5) AS p50, count(*) AS n
FROM latest l JOIN split_manifest m ON m.asset = l.asset WHERE l.score IS NOT NULL GROUP BY m.partition""")
SITE_DAILY_ALERTS = with_(DAILY_CTE, """
SELECT r.site, d.day, count(*) AS n_machines, count(*) FILTER (WHERE d.mean_score >= 0.5) AS n_alerts,
       coalesce(list_sort(list(d.asset) FILTER (WHERE d.mean_score >= 0.5)), []) AS alerted
FROM daily d LEFT JOIN asset_registry r ON r.asset = d.asset GROUP BY r.site, d.day""")

CONFUSION = """
count(*) FILTER (WHERE truth = 1 AND pred = 1) AS tp, count(*) FILTER (WHERE truth = 0 AND pred = 1) AS fp,
count(*) FILTER (WHERE truth = 1 AND pred = 0) AS fn, count(*) FILTER (WHERE truth = 0 AND pred = 0) AS tn"""
POINTWISE_METRICS = with_(HOURS_CTE, f""",
c AS (SELECT asset, {CONFUSION} FROM hours GROUP BY asset),
r AS (SELECT *, CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
             CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS prec FROM c)
SELECT asset, tp, fp, fn, tn, recall, CASE WHEN prec + recall = 0 THEN 0.0 ELSE 2 * prec * recall / (prec + recall) END AS f1,
       CASE WHEN fp + tn = 0 THEN NULL ELSE fp / (fp + tn) END AS fpr FROM r""")
RUNS_CTE = HOURS_CTE + """,
idx AS (SELECT *, row_number() OVER (PARTITION BY asset ORDER BY ts) - 1 AS i FROM hours),
st AS (SELECT s.asset, s.series, s.i, s.ts, s.v, s.o FROM (
         SELECT asset, 'truth' AS series, i, ts, truth AS v, pred AS o FROM idx
         UNION ALL SELECT asset, 'pred', i, ts, pred, truth FROM idx) s),
isl AS (SELECT *, i - row_number() OVER (PARTITION BY asset, series ORDER BY i) AS k FROM st WHERE v = 1),
segs AS (SELECT asset, series, min(i) AS start_idx, max(i) + 1 AS end_idx, min(ts) AS start_ts, max(ts) AS last_ts,
                max(o) AS hit FROM isl GROUP BY asset, series, k),
nh AS (SELECT asset, count(*) AS n FROM hours GROUP BY asset)"""
LABEL_SEGMENTS = with_(RUNS_CTE, "SELECT asset, series, start_idx, end_idx, start_ts, last_ts FROM segs")
OVERLAP_CONFUSION_CTE = RUNS_CTE + """,
oc AS (
  SELECT nh.asset,
         (SELECT count(*) FROM segs e WHERE e.asset = nh.asset AND e.series = 'truth' AND EXISTS (
             SELECT 1 FROM segs o WHERE o.asset = e.asset AND o.series = 'pred' AND e.start_idx < o.end_idx AND o.start_idx < e.end_idx)) AS tp,
         (SELECT count(*) FROM segs e WHERE e.asset = nh.asset AND e.series = 'truth' AND NOT EXISTS (
             SELECT 1 FROM segs o WHERE o.asset = e.asset AND o.series = 'pred' AND e.start_idx < o.end_idx AND o.start_idx < e.end_idx)) AS fn,
         (SELECT count(*) FROM segs o WHERE o.asset = nh.asset AND o.series = 'pred' AND NOT EXISTS (
             SELECT 1 FROM segs e WHERE e.asset = o.asset AND e.series = 'truth' AND e.start_idx < o.end_idx AND o.start_idx < e.end_idx)) AS fp
  FROM nh),
rng AS (
  SELECT e.asset, least(e.start_idx, f.start_idx) AS s, greatest(e.end_idx, f.end_idx) AS e
  FROM segs e JOIN LATERAL (SELECT o.start_idx, o.end_idx FROM segs o WHERE o.asset = e.asset AND o.series = 'pred'
                            AND e.start_idx < o.end_idx AND o.start_idx < e.end_idx ORDER BY o.start_idx LIMIT 1) f ON TRUE
  WHERE e.series = 'truth'
  UNION ALL
  SELECT e.asset, e.start_idx, e.end_idx FROM segs e WHERE e.series = 'truth' AND NOT EXISTS (
      SELECT 1 FROM segs o WHERE o.asset = e.asset AND o.series = 'pred' AND e.start_idx < o.end_idx AND o.start_idx < e.end_idx)
  UNION ALL
  SELECT o.asset, o.start_idx, o.end_idx FROM segs o WHERE o.series = 'pred' AND NOT EXISTS (
      SELECT 1 FROM segs e WHERE e.asset = o.asset AND e.series = 'truth' AND e.start_idx < o.end_idx AND o.start_idx < e.end_idx)),
ordered AS (SELECT *, coalesce(lag(e) OVER (PARTITION BY asset ORDER BY s, e), 0) AS prev_e,
                   row_number() OVER (PARTITION BY asset ORDER BY s DESC, e DESC) AS from_end FROM rng),
tn AS (
  SELECT nh.asset, count(o.asset) AS n_ranges,
         CASE WHEN count(o.asset) = 0 THEN 1 ELSE count(*) FILTER (WHERE o.s > o.prev_e)
              + CASE WHEN max(o.e) FILTER (WHERE o.from_end = 1) <> max(nh.n) THEN 1 ELSE 0 END END AS tn
  FROM nh LEFT JOIN ordered o ON o.asset = nh.asset GROUP BY nh.asset),
om AS (
  SELECT oc.asset, CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
         CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS prec,
         CASE WHEN fp + tn.tn = 0 THEN 0.0 ELSE fp / (fp + tn.tn) END AS fpr
  FROM oc JOIN tn ON tn.asset = oc.asset)"""
OVERLAP_CONFUSION = with_(OVERLAP_CONFUSION_CTE, "SELECT asset, tp, fn, fp FROM oc")
OVERLAP_TRUE_NEGATIVES = with_(OVERLAP_CONFUSION_CTE, "SELECT asset, n_ranges, tn FROM tn")
OVERLAP_METRICS = with_(OVERLAP_CONFUSION_CTE, """
SELECT asset, recall, CASE WHEN prec + recall = 0 THEN 0.0 ELSE 2 * prec * recall / (prec + recall) END AS f1, fpr FROM om""")
EVALUATE_CTE = OVERLAP_CONFUSION_CTE + f""",
pc AS (SELECT asset, {CONFUSION}, max(truth) = 1 AS has_anomaly FROM hours GROUP BY asset),
pw AS (SELECT *, CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
              CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS prec FROM pc),
ev AS (
  SELECT m.partition, pw.asset, pw.recall AS pointwise_recall,
         CASE WHEN pw.prec + pw.recall = 0 THEN 0.0 ELSE 2 * pw.prec * pw.recall / (pw.prec + pw.recall) END AS pointwise_f1,
         CASE WHEN pw.fp + pw.tn = 0 THEN NULL ELSE pw.fp / (pw.fp + pw.tn) END AS pointwise_fpr,
         om.recall AS overlap_recall,
         CASE WHEN om.prec + om.recall = 0 THEN 0.0 ELSE 2 * om.prec * om.recall / (om.prec + om.recall) END AS overlap_f1,
         om.fpr AS overlap_fpr, pw.has_anomaly
  FROM pw JOIN om ON om.asset = pw.asset JOIN split_manifest m ON m.asset = pw.asset)"""
EVALUATE_SCORES = with_(EVALUATE_CTE, "SELECT * FROM ev")
PARTITION_SUMMARY = with_(EVALUATE_CTE, """,
lm AS (UNPIVOT ev ON pointwise_recall, pointwise_f1, pointwise_fpr, overlap_recall, overlap_f1, overlap_fpr
       INTO NAME metric VALUE value),
parts AS (SELECT partition, count(*) AS n_assets, count(*) FILTER (WHERE has_anomaly) AS n_anomalous FROM ev GROUP BY partition),
mets AS (SELECT DISTINCT p.partition, m.metric FROM parts p, (SELECT unnest(['pointwise_recall', 'pointwise_f1', 'pointwise_fpr',
         'overlap_recall', 'overlap_f1', 'overlap_fpr']) AS metric) m)
SELECT mets.partition, mets.metric,
       coalesce(avg(lm.value) FILTER (WHERE lm.metric LIKE '%fpr' OR lm.has_anomaly), 0.0) AS mean,
       coalesce(stddev_samp(lm.value) FILTER (WHERE lm.metric LIKE '%fpr' OR lm.has_anomaly), 0.0) AS std,
       max(parts.n_assets) AS n_assets, max(parts.n_anomalous) AS n_anomalous
FROM mets JOIN parts ON parts.partition = mets.partition
LEFT JOIN lm ON lm.partition = mets.partition AND lm.metric = mets.metric
GROUP BY mets.partition, mets.metric""")
TOP_BOTTOM_ASSETS = with_(EVALUATE_CTE, """,
lm AS (UNPIVOT ev ON pointwise_recall, pointwise_f1, pointwise_fpr, overlap_recall, overlap_f1, overlap_fpr
       INTO NAME metric VALUE value),
el AS (SELECT * FROM lm WHERE (metric LIKE '%fpr' OR has_anomaly) AND value IS NOT NULL),
both_ends AS (
  SELECT partition, metric, 'top' AS "end", asset, value,
         row_number() OVER (PARTITION BY partition, metric ORDER BY CASE WHEN metric LIKE '%fpr' THEN value ELSE -value END, asset) AS rank
  FROM el
  UNION ALL
  SELECT partition, metric, 'bottom', asset, value,
         row_number() OVER (PARTITION BY partition, metric ORDER BY CASE WHEN metric LIKE '%fpr' THEN -value ELSE value END, asset)
  FROM el)
SELECT partition, metric, "end", CAST(rank AS INTEGER) AS rank, asset, value FROM both_ends WHERE rank <= 5""")
SWEEP_CTE = HOURS_CTE + """,
vh AS (SELECT h.* FROM hours h JOIN split_manifest m ON m.asset = h.asset WHERE m.partition = 'val' AND h.score IS NOT NULL),
cands AS (SELECT DISTINCT round_even(score, 1) AS t FROM vh),
c2 AS (SELECT t FROM cands WHERE t > (SELECT min(t) FROM cands) AND t < (SELECT max(t) FROM cands)),
tot AS (SELECT count(*) FILTER (WHERE truth = 1) AS p, count(*) FILTER (WHERE truth <> 1) AS n FROM vh),
sw AS (
  SELECT c2.t AS threshold,
         count(*) FILTER (WHERE vh.truth = 1 AND vh.score >= c2.t AND vh.operating <> 0) AS tp,
         count(*) FILTER (WHERE vh.truth <> 1 AND vh.score >= c2.t AND vh.operating <> 0) AS fp
  FROM c2, vh GROUP BY c2.t),
sweep AS (
  SELECT threshold, CASE WHEN tot.p = 0 THEN 0.0 ELSE tp / tot.p END AS recall,
         CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS prec,
         CASE WHEN tot.n = 0 THEN NULL ELSE fp / tot.n END AS fpr
  FROM sw, tot)"""
THRESHOLD_SWEEP = with_(SWEEP_CTE, """
SELECT threshold, recall, CASE WHEN prec + recall = 0 THEN 0.0 ELSE 2 * prec * recall / (prec + recall) END AS f1, fpr
FROM sweep WHERE recall >= 0.4""")
BEST_THRESHOLD = with_(SWEEP_CTE, """,
ok AS (SELECT threshold, recall, CASE WHEN prec + recall = 0 THEN 0.0 ELSE 2 * prec * recall / (prec + recall) END AS f1,
              fpr, false AS is_default FROM sweep WHERE recall >= 0.4 AND fpr <= 0.2
       UNION ALL SELECT 0.5, NULL, NULL, NULL, true)
SELECT * FROM ok ORDER BY is_default, recall DESC, threshold LIMIT 1""")
PRECISION_RECALL_CURVE = with_(HOURS_CTE, """,
ph AS (SELECT h.*, m.partition FROM hours h JOIN split_manifest m ON m.asset = h.asset WHERE h.score IS NOT NULL),
ts_ AS (SELECT DISTINCT partition, score AS t FROM ph),
cnt AS (SELECT t.partition, t.t, count(*) FILTER (WHERE p.truth = 1) AS tp, count(*) FILTER (WHERE p.truth <> 1) AS fp
        FROM ts_ t JOIN ph p ON p.partition = t.partition AND p.score >= t.t GROUP BY t.partition, t.t),
pos AS (SELECT partition, count(*) FILTER (WHERE truth = 1) AS p FROM ph GROUP BY partition)
SELECT c.partition, c.t AS threshold, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN pos.p = 0 THEN 0.0 ELSE tp / pos.p END AS recall
FROM cnt c JOIN pos ON pos.partition = c.partition""")
ANOMALY_SPANS = with_(HOURS_CTE + "," + DAILY_CTE.replace(LATEST_CTE + ",", ""), """,
ser AS (
  SELECT asset, 'hourly' AS source, 'truth' AS series, ts, truth AS v FROM hours
  UNION ALL SELECT asset, 'hourly', 'pred', ts, pred FROM hours
  UNION ALL SELECT asset, 'daily', 'prediction', CAST(day AS TIMESTAMP),
                   CASE WHEN mean_score IS NULL THEN NULL WHEN mean_score < 0.5 THEN 0 ELSE 1 END FROM daily),
nx AS (SELECT *, lead(ts) OVER w AS nxt, coalesce(lag(v) OVER w, 0) AS pv FROM ser
       WINDOW w AS (PARTITION BY asset, source, series ORDER BY ts)),
runs AS (SELECT *, sum(CASE WHEN v = 1 AND pv IS DISTINCT FROM 1 THEN 1 ELSE 0 END) OVER
                (PARTITION BY asset, source, series ORDER BY ts ROWS UNBOUNDED PRECEDING) AS r FROM nx)
SELECT asset, source, series, min(ts) AS start_ts, arg_max(coalesce(nxt, ts), ts) AS end_ts
FROM runs WHERE v = 1 GROUP BY asset, source, series, r""")
ALERT_LEAD_TIME = f"""
WITH e AS (SELECT * FROM ({UPSERT_ANNOTATIONS}) WHERE kind = 'ANOMALY' AND end_ts >= start_ts),
p AS (SELECT * FROM ({INFERENCE_REPORT}) WHERE pred IS NOT NULL),
f AS (SELECT e.annotation_id, e.asset, e.start_ts, e.end_ts, count(p.ts) AS n_scored,
             min(CASE WHEN p.pred = 1 THEN p.ts END) AS first_alert_ts
      FROM e LEFT JOIN p ON p.asset = e.asset AND p.ts BETWEEN e.start_ts - INTERVAL 24 HOUR AND e.end_ts GROUP BY ALL)
SELECT *, epoch(start_ts - first_alert_ts) / 3600 AS lead_hours,
       CASE WHEN n_scored = 0 THEN 'unscored' WHEN first_alert_ts IS NULL THEN 'missed'
            WHEN first_alert_ts < start_ts THEN 'early' ELSE 'late' END AS outcome FROM f"""
SENSOR_DRIFT = with_(FIT_SCALERS_CTE.replace("FROM clean c JOIN split_manifest m ON m.asset = c.asset WHERE",
                                             "FROM clean c JOIN split_manifest m ON m.asset = c.asset WHERE c.ts < TIMESTAMP '2022-01-01' AND"), """,
fresh AS (SELECT asset, measure, count(*) AS n_new, quantile_cont(value, 0.5) AS new_median,
                 quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS width
          FROM clean WHERE anomaly = 0 AND ts >= TIMESTAMP '2022-01-01' GROUP BY asset, measure)
SELECT f.asset, f.measure, coalesce(o.scope, g.scope) AS scope, coalesce(o.center, g.center) AS center,
       coalesce(o.scale, g.scale) AS scale, n_new, new_median, (new_median - coalesce(o.center, g.center)) / coalesce(o.scale, g.scale) AS shift,
       width / coalesce(o.scale, g.scale) AS spread
FROM fresh f LEFT JOIN params o ON o.scope = 'asset' AND o.asset = f.asset AND o.measure = f.measure
LEFT JOIN params g ON g.scope = 'global' AND g.measure = f.measure""")
RELABEL_WITH_NEW_SHEET = with_(READINGS_CTE + "," + RECORDS_CTE, """,
dated AS (SELECT *, strptime(regexp_extract(sheet, '(\\d{8})', 1), '%Y%m%d') AS day FROM recs),
sides AS (SELECT 'new' AS side, * FROM dated
          UNION ALL SELECT 'old', * FROM dated WHERE day < (SELECT max(strptime(regexp_extract(sheet, '(\\d{8})', 1), '%Y%m%d')) FROM annotations)),
cur AS (SELECT * FROM sides QUALIFY row_number() OVER (PARTITION BY side, annotation_id ORDER BY day DESC, sheet DESC, sheet_row DESC) = 1),
times AS (SELECT DISTINCT asset, ts FROM readings WHERE ts > TIMESTAMP '2021-07-01 00:00:00'),
lab AS (
  SELECT s.side, t.asset, t.ts,
         CASE WHEN count(*) FILTER (WHERE c.kind = 'IGNORE' AND t.ts <= c.end_ts) > 0 THEN NULL
              ELSE (count(*) FILTER (WHERE c.kind = 'ANOMALY' AND t.ts BETWEEN c.start_ts AND c.end_ts) > 0)::INT END AS anomaly
  FROM times t CROSS JOIN (VALUES ('old'), ('new')) s(side) LEFT JOIN cur c ON c.side = s.side AND c.asset = t.asset
  GROUP BY s.side, t.asset, t.ts)
SELECT o.asset, o.ts, o.anomaly AS old_anomaly, n.anomaly AS new_anomaly
FROM lab o JOIN lab n ON o.side = 'old' AND n.side = 'new' AND o.asset = n.asset AND o.ts = n.ts
WHERE o.anomaly IS DISTINCT FROM n.anomaly""")
