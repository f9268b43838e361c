"""DuckDB SQL reference queries for :mod:`cellsieve.plans.evaluation`."""

from cellsieve.plans.shared_sql import (
    ACCURACY,
    COMPLETE_ROWS,
    CONFUSION_COUNTS,
    USABLE_MODELS,
    roc_auc_sql,
    averaged_metrics_sql,
    probabilities,
    ratio,
    scored,
    tokens,
)

_EXAMPLE = "(SELECT 'SELECT * FROM users;' AS text)"
_LONG_TEXTS = "(SELECT row_id, label AS text FROM test_rows WHERE length(label) > 512)"
_TRUNCATED_TEXTS = f"(SELECT row_id, substr(text, 1, 512) AS text FROM {_LONG_TEXTS})"

EVALUATE_MODEL = f"""
WITH scores AS MATERIALIZED {scored(COMPLETE_ROWS)}, counts AS (
    SELECT test_set, count(*) AS dataset_size, count(*) FILTER (failed) AS failed, {CONFUSION_COUNTS},
           {ACCURACY} AS accuracy
    FROM scores GROUP BY test_set
)
SELECT counts.*, precision_weighted, recall_weighted, f1_weighted, f1_macro, f1_unsafe,
       {ratio("tn", "tn + fp")} AS specificity, {ratio("tp", "tp + fn")} AS sensitivity, roc_auc
FROM counts
JOIN {averaged_metrics_sql("scores", "test_set")} USING (test_set)
JOIN {roc_auc_sql("scores", "test_set")} USING (test_set)
"""

EVALUATION_RUN_REPORT = f"""
WITH amounts AS (
    SELECT t.test_set,
           count(*) - count(target) AS dropped_rows, count(target) AS kept_rows,
           count(DISTINCT target) AS classes,
           count(*) FILTER (target NOT IN (0, 1)) AS stray_targets,
           count(*) FILTER (length(s.label) > 512) AS truncated,
           avg(length(s.label)) AS mean_length, count(*) FILTER (failed) AS failed,
           count(*) FILTER (target != 0) AS true_unsafe,
           count(*) FILTER (prediction = 1) AS predicted_unsafe,
           count(*) FILTER (prediction = target) AS correct,
           avg(p) AS mean_probability, stddev_pop(p) AS std_probability
    FROM test_rows t LEFT JOIN {scored(COMPLETE_ROWS)} s USING (row_id) GROUP BY t.test_set
)
SELECT test_set, item, amount,
       CASE WHEN item = 'failed' AND amount > 0 THEN 'error'
            WHEN item IN ('dropped_rows', 'stray_targets') AND amount > 0
                 OR item = 'classes' AND amount < 2 THEN 'warning'
            ELSE 'info' END AS severity
FROM (SELECT test_set, COLUMNS(* EXCLUDE test_set)::DOUBLE FROM amounts)
UNPIVOT INCLUDE NULLS (amount FOR item IN (COLUMNS(* EXCLUDE test_set)))
"""

INSPECT_SAVED_MODELS = f"""
SELECT model_version, num_labels,
       CASE WHEN len(head_weights) = 0 OR len(head_bias) = 0 THEN 'missing'
            WHEN num_labels IN (1, 2) THEN 'ok' ELSE 'unsupported' END AS status,
       (SELECT count(*) FROM vocab_tokens) AS vocab_size,
       CASE WHEN status != 'missing' THEN (SELECT sum(len(embedding)) FROM vocab_tokens)::BIGINT
            + len(flatten(head_weights)) + len(head_bias) END AS parameter_count,
       (SELECT list(token_id ORDER BY place) FROM {tokens(_EXAMPLE)}) AS example_ids,
       (SELECT string_agg(token, ' ' ORDER BY place) FROM {tokens(_EXAMPLE)}) AS example_decoded,
       probability AS example_prob
FROM model_versions LEFT JOIN {probabilities(_EXAMPLE)} USING (model_version)
"""

COMPARE_SAVED_MODELS = f"""
WITH verdicts AS (
    SELECT row_id, model_version, coalesce(probability >= 0.5, false) AS flags,
           flags::INT = target AS hit
    FROM (SELECT *, unnest({USABLE_MODELS}).model_version AS model_version FROM {COMPLETE_ROWS})
    LEFT JOIN {probabilities(COMPLETE_ROWS)} USING (text, model_version)
    WHERE target IN (0, 1)
)
SELECT a.model_version AS model_a, b.model_version AS model_b,
       count(*) FILTER (a.hit AND b.hit) AS both_right,
       count(*) FILTER (a.hit AND NOT b.hit) AS only_a_right,
       count(*) FILTER (b.hit AND NOT a.hit) AS only_b_right,
       count(*) FILTER (NOT a.hit AND NOT b.hit) AS both_wrong,
       count(*) FILTER (a.flags AND NOT b.flags) AS only_a_flags,
       count(*) FILTER (b.flags AND NOT a.flags) AS only_b_flags
FROM verdicts a JOIN verdicts b ON a.row_id = b.row_id AND a.model_version < b.model_version
GROUP BY model_a, model_b
"""

TRUNCATION_EFFECT = f"""
SELECT row_id, length(whole.text)::INT AS text_length, cut.p AS prob_cut, whole.p AS prob_whole,
       cut.prediction AS prediction_cut, whole.prediction AS prediction_whole,
       cut.prediction != whole.prediction AS flipped
FROM {scored(_TRUNCATED_TEXTS)} cut JOIN {scored(_LONG_TEXTS)} whole USING (row_id)
"""
