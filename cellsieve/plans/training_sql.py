"""DuckDB reference queries for the exact results of :mod:`cellsieve.plans.training`."""

from cellsieve.plans.shared_sql import (
    ACCURACY,
    CONFUSION_COUNTS,
    CORPUS,
    CSV_RECORDS,
    F1,
    ratio,
    words,
)

VALIDATE_TRAINING_FILES = f"""
SELECT file_id, count(outcome) AS records,
       count(*) FILTER (outcome = 'bad_fields') AS bad_fields,
       count(*) FILTER (outcome = 'bad_id') AS bad_id,
       count(*) FILTER (outcome = 'bad_note') AS bad_note,
       count(*) FILTER (outcome = 'valid' AND note = 0) AS safe_rows,
       count(*) FILTER (outcome = 'valid' AND note = 1) AS unsafe_rows,
       count(*) FILTER (outcome = 'valid' AND label IS NULL) AS missing_texts,
       CASE WHEN lost THEN 'lost' WHEN records = 0 THEN 'empty'
            WHEN safe_rows < 2 OR unsafe_rows < 2 THEN 'too_few' ELSE 'ok' END AS status
FROM (SELECT file_id, content IS NULL AS lost FROM training_files)
LEFT JOIN {CSV_RECORDS} USING (file_id) GROUP BY file_id, lost
"""

INGEST_TRAINING_CSV = (
    f"SELECT file_id, id, label, note FROM {CSV_RECORDS} WHERE outcome = 'valid'"
)

PREPARE_TRAINING_ROWS = f"SELECT id, text, target FROM {CORPUS}"

NAIVE_BAYES_PARAMETERS = f"""
WITH counts AS (
    SELECT word, target, count(*) AS n
    FROM (SELECT target, unnest({words("text")}) AS word FROM {CORPUS}) GROUP BY word, target
), priors AS (
    SELECT target, ln(count(*) / sum(count(*)) OVER ()) AS log_prior FROM {CORPUS} GROUP BY target
)
SELECT word, target, coalesce(n, 0) AS occurrences,
       ln((occurrences + 1) / sum(occurrences + 1) OVER (PARTITION BY target)) AS log_likelihood,
       log_prior
FROM (SELECT DISTINCT word, unnest([0, 1]) AS target FROM counts)
JOIN priors USING (target) LEFT JOIN counts USING (word, target)
"""

NAIVE_BAYES_SCORES = f"""
WITH evidence AS (
    SELECT word, sum(log_likelihood * (2 * target - 1)) AS weight
    FROM ({NAIVE_BAYES_PARAMETERS}) GROUP BY word
), sums AS (
    SELECT row_id, sum(weight) AS total
    FROM (SELECT row_id, unnest({words("substr(label, 1, 512)")}) AS word FROM test_rows)
    JOIN evidence USING (word) GROUP BY row_id
), prior AS (
    SELECT ln(nullif(sum(target), 0) / nullif(sum(1 - target), 0)) FROM {CORPUS}
)
SELECT row_id, log_odds, (log_odds >= 0)::INT AS prediction
FROM (SELECT row_id, (FROM prior) + coalesce(total, 0) AS log_odds
      FROM test_rows LEFT JOIN sums USING (row_id) WHERE label IS NOT NULL)
WHERE log_odds IS NOT NULL
"""

_LOG_ODDS = """(
    SELECT DISTINCT id, model_version, epoch_no, len(logits) AS outputs,
           CASE WHEN len(logits) = 1 AND isfinite(logits[1]) THEN logits[1]::DOUBLE
                WHEN len(logits) = 2 AND isfinite(logits[1]) AND isfinite(logits[2])
                THEN logits[2]::DOUBLE - logits[1]::DOUBLE END AS z
    FROM holdout_logits
)"""

LOGITS_TO_DECISIONS = f"""
SELECT id, model_version, epoch_no, coalesce(1 / (1 + exp(z)), 0.5) AS prob_safe,
       coalesce(1 / (1 + exp(-z)), 0.5) AS prob_unsafe,
       (z IS NOT NULL AND prob_unsafe >= 0.5)::INT AS threshold_prediction,
       coalesce(z > 0, false)::INT AS argmax_prediction, z IS NULL AS failed
FROM {_LOG_ODDS}
"""

HOLDOUT_EPOCH_METRICS = f"""
WITH decided AS (
    SELECT *, (z > 0)::INT AS prediction, z * (1 - 2 * target) AS against
    FROM {_LOG_ODDS} JOIN {CORPUS} USING (id) WHERE outputs = 2 AND z IS NOT NULL
), epochs AS (
    SELECT model_version, epoch_no, count(*) AS row_count, {CONFUSION_COUNTS}, {ACCURACY} AS accuracy,
           avg(CASE WHEN against > 40 THEN against ELSE ln(1 + exp(against)) END) AS loss
    FROM decided GROUP BY model_version, epoch_no
)
SELECT model_version, epoch_no, row_count, loss, accuracy,
       {ratio("tp", "tp + fp")} AS precision_unsafe, {ratio("tp", "tp + fn")} AS recall_unsafe,
       {F1} AS f1_unsafe,
       row_number() OVER (PARTITION BY model_version ORDER BY {F1} DESC, epoch_no) = 1 AS is_best
FROM epochs
"""
