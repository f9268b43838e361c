"""DuckDB reference queries for the exact results of :mod:`cellsieve.plans.model_quality`."""

from cellsieve.plans.shared_sql import (
    ACCURACY,
    BINARY_SCORES,
    CONFUSION_COUNTS,
    F1,
    ratio,
    words,
)

MODEL_LEADERBOARD = f"""
WITH ranked AS (
    SELECT *, avg(target) OVER (PARTITION BY model_version ORDER BY p DESC) AS share_above,
           sum(1 - target) OVER (PARTITION BY model_version ORDER BY p)
           - sum(1 - target) OVER (PARTITION BY model_version, p) / 2 AS beaten
    FROM {BINARY_SCORES}
), models AS (
    SELECT model_version, count(*) FILTER (target = 1) AS positives,
           count(*) FILTER (target = 0) AS negatives,
           sum(beaten * target) / (positives * negatives) AS roc_auc,
           avg(share_above) FILTER (target = 1) AS average_precision
    FROM ranked GROUP BY model_version HAVING positives > 0 AND negatives > 0
)
SELECT *, (rank() OVER (ORDER BY roc_auc DESC))::INT AS place FROM models
"""

THRESHOLD_SWEEP = f"""
SELECT model_version, pct::INT AS threshold_pct, {CONFUSION_COUNTS},
       {ratio("tp", "tp + fp")} AS precision_unsafe, {ratio("tp", "tp + fn")} AS recall_unsafe,
       {F1} AS f1_unsafe
FROM (SELECT model_version, target, pct, (p >= pct / 100)::INT AS prediction
      FROM (SELECT *, unnest(range(101)) AS pct FROM {BINARY_SCORES}))
GROUP BY model_version, pct
"""

CHOOSE_THRESHOLDS = f"""
WITH candidates AS (
    SELECT model_version, p AS threshold,
           (sum(neg) OVER down)::BIGINT AS fp, (sum(pos) OVER down)::BIGINT AS tp,
           (sum(neg) OVER model)::BIGINT - fp AS tn, (sum(pos) OVER model)::BIGINT - tp AS fn
    FROM (SELECT model_version, p, sum(target) AS pos, sum(1 - target) AS neg
          FROM {BINARY_SCORES} GROUP BY model_version, p)
    WINDOW model AS (PARTITION BY model_version),
           down AS (PARTITION BY model_version ORDER BY p DESC)
), rated AS (
    SELECT *, {F1} AS f1_unsafe FROM candidates WHERE tn + fp > 0 AND fn + tp > 0
)
SELECT model_version, goal, threshold, tn, fp, fn, tp, f1_unsafe FROM (
    SELECT *, 'best_f1' AS goal FROM rated
    QUALIFY row_number() OVER (PARTITION BY model_version ORDER BY -f1_unsafe, -threshold) = 1
    UNION ALL
    SELECT *, 'fpr_1pct' FROM rated WHERE 100 * fp <= tn + fp
    QUALIFY row_number() OVER (PARTITION BY model_version ORDER BY threshold) = 1
)
"""

CALIBRATION_TABLE = f"""
SELECT model_version, band::INT AS band, count(p) AS row_count,
       count(*) FILTER (target = 1) AS unsafe_count, avg(p) AS mean_prob,
       avg(target) AS unsafe_share
FROM (SELECT DISTINCT model_version, unnest(range(10)) AS band FROM {BINARY_SCORES})
LEFT JOIN (SELECT *, least(floor(10 * p), 9)::BIGINT AS band FROM {BINARY_SCORES})
    USING (model_version, band)
GROUP BY model_version, band
"""

ROLLING_DAILY_METRICS = f"""
SELECT model_version, day + days_later::INT AS score_date,
       count(*) FILTER (days_later = 0) AS day_rows, {CONFUSION_COUNTS},
       {ACCURACY} AS accuracy, {F1} AS f1_unsafe
FROM (SELECT *, (scored_at AT TIME ZONE 'UTC')::DATE AS day, unnest(range(7)) AS days_later
      FROM {BINARY_SCORES})
GROUP BY model_version, score_date HAVING day_rows > 0
"""

METRICS_BY_TEXT_LENGTH = f"""
SELECT model_version,
       CASE WHEN length(label) > 512 THEN '513+' WHEN length(label) > 63 THEN '64-512'
            WHEN length(label) > 15 THEN '16-63' WHEN length(label) >= 0 THEN '0-15'
            ELSE 'unknown' END AS length_band,
       count(*) AS row_count, {CONFUSION_COUNTS}, {ACCURACY} AS accuracy, {F1} AS f1_unsafe
FROM {BINARY_SCORES} LEFT JOIN test_rows USING (row_id) GROUP BY model_version, length_band
"""

WORST_ERRORS = f"""
SELECT model_version, ['false_positive', 'false_negative'][target + 1] AS kind,
       (row_number() OVER (
           PARTITION BY model_version, target ORDER BY p * (2 * target - 1), score_id
       ))::INT AS place,
       score_id, row_id, p AS prob_unsafe, substr(label, 1, 512) AS text
FROM {BINARY_SCORES} LEFT JOIN test_rows USING (row_id)
WHERE target != prediction QUALIFY place <= 100
"""

ERROR_WORDS = f"""
WITH held AS (
    SELECT DISTINCT score_id, model_version, target != prediction AS wrong,
           unnest({words("substr(label, 1, 512)")}) AS word
    FROM {BINARY_SCORES} JOIN test_rows USING (row_id)
), rated AS (
    SELECT model_version, word, count(*) AS row_count, count(*) FILTER (wrong) AS wrong_count,
           wrong_count / row_count AS error_rate
    FROM held GROUP BY model_version, word HAVING row_count >= 10
)
SELECT model_version,
       (row_number() OVER (
           PARTITION BY model_version ORDER BY error_rate DESC, row_count DESC, word
       ))::INT AS place,
       word, row_count, wrong_count, error_rate
FROM rated QUALIFY place <= 50
"""
