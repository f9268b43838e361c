"""DuckDB reference queries for the final results of :mod:`cellsieve.plans.streams`."""

from cellsieve.plans.shared_sql import (
    ACCURACY,
    ALL_SCORES,
    CELLS,
    CONFUSION_COUNTS,
    CORPUS,
    CSV_RECORDS,
    LABELLED_SCORES,
    ratio,
    scored,
    words,
)

STREAM_INGEST_TRAINING_CSV = f"""
SELECT id, label, note, file_id FROM {CSV_RECORDS} WHERE outcome = 'valid'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_id DESC, line_no DESC) = 1
"""

STREAM_UPDATE_WORD_COUNTS = f"""
SELECT word, count(*) FILTER (target = 0) AS safe_count,
       count(*) FILTER (target = 1) AS unsafe_count
FROM (SELECT target, unnest({words("text")}) AS word FROM {CORPUS}
      UNION ALL SELECT target, '[ROWS]' FROM {CORPUS})
GROUP BY word
"""

STREAM_SCORE_CELLS = f"""
SELECT cell_id, dataset_id, row_no, column_name, read_at AT TIME ZONE 'UTC' AS read_at,
       p AS prob_unsafe
FROM {scored(CELLS)} WHERE prediction = 1
"""

STREAM_HOURLY_UNSAFE_RATE = f"""
SELECT date_trunc('hour', read_at AT TIME ZONE 'UTC') AS hour_start, count(*) AS cells,
       count(*) FILTER (failed) AS failed, count(*) FILTER (prediction = 1) AS flagged,
       100 * flagged / cells AS flagged_pct
FROM {scored(CELLS)} WHERE read_at IS NOT NULL GROUP BY hour_start
"""

STREAM_RUNNING_METRICS = f"""
SELECT run_id, count(*) AS row_count, count(*) FILTER (failed) AS failed, {CONFUSION_COUNTS},
       {ACCURACY} AS accuracy, {ratio("tn", "tn + fp")} AS specificity,
       {ratio("tp", "tp + fn")} AS sensitivity
FROM {LABELLED_SCORES} GROUP BY run_id
"""

STREAM_LATEST_SCORES = f"""
SELECT model_version, row_id, score_id, scored_at AT TIME ZONE 'UTC' AS scored_at,
       p AS prob_unsafe, prediction, failed, count(*) OVER pair AS attempts
FROM {ALL_SCORES} WHERE row_id IS NOT NULL
WINDOW pair AS (PARTITION BY model_version, row_id)
QUALIFY row_number() OVER (pair ORDER BY scored_at DESC, score_id DESC) = 1
"""

STREAM_FAILURE_WINDOWS = f"""
SELECT model_version,
       time_bucket(INTERVAL 15 MINUTE, scored_at AT TIME ZONE 'UTC') - to_minutes(back)
           AS window_start,
       count(*) AS row_count, count(*) FILTER (failed) AS failed,
       avg(failed::INT) AS failure_share, 1000 * avg(spent) AS mean_ms
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM {ALL_SCORES})
GROUP BY model_version, window_start
"""
