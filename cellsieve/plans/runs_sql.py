"""DuckDB reference queries for the results of :mod:`cellsieve.plans.runs`."""

from cellsieve.plans.shared_sql import (
    ACCURACY,
    ALL_SCORES,
    CONFUSION_COUNTS,
    LABELLED_SCORES,
    roc_auc_sql,
    averaged_metrics_sql,
    ratio,
)

PREDICTION_DISTRIBUTION = f"""
SELECT run_id, prediction, CASE prediction WHEN 0 THEN 'SAFE' ELSE 'UNSAFE' END AS class_name,
       count(*) AS row_count, 100 * count(*) / sum(count(*)) OVER (PARTITION BY run_id) AS pct
FROM {ALL_SCORES} GROUP BY run_id, prediction
"""

TRUE_VS_PREDICTED_DISTRIBUTION = f"""
SELECT run_id, class_value, CASE class_value WHEN 0 THEN 'SAFE' ELSE 'UNSAFE' END AS class_name,
       count(*) FILTER (is_true) AS true_count, count(*) FILTER (NOT is_true) AS predicted_count,
       100 * true_count / n AS true_pct, 100 * predicted_count / n AS predicted_pct
FROM (
    SELECT run_id, n, unnest([target, prediction]) AS class_value, unnest([true, false]) AS is_true
    FROM (SELECT *, count(*) OVER (PARTITION BY run_id) AS n FROM {LABELLED_SCORES})
)
GROUP BY run_id, class_value, n
"""

PROBABILITY_STATS = f"""
SELECT run_id, count(*) AS row_count, avg(p) AS mean_prob, stddev_pop(p) AS std_prob,
       min(p) AS min_prob, max(p) AS max_prob
FROM {ALL_SCORES} GROUP BY run_id
"""

INFERENCE_TIMING = f"""
SELECT run_id, count(*) AS row_count, count(*) FILTER (failed) AS failed, sum(spent) AS total_s,
       1000 * avg(spent) AS mean_ms, row_count / nullif(total_s, 0) AS rows_per_s
FROM {ALL_SCORES} GROUP BY run_id
"""

CONFUSION_MATRIX = f"""
SELECT run_id, unnest([0, 0, 1, 1]) AS true_label, unnest([0, 1, 0, 1]) AS predicted_label,
       unnest(['Safe', 'Safe', 'Unsafe', 'Unsafe']) AS true_name,
       unnest(['Safe', 'Unsafe', 'Safe', 'Unsafe']) AS predicted_name,
       unnest([tn, fp, fn, tp]) AS row_count
FROM (SELECT run_id, {CONFUSION_COUNTS} FROM {LABELLED_SCORES} GROUP BY run_id)
"""

CLASSIFICATION_METRICS = f"""
SELECT run_id, row_count, tn + tp AS correct, accuracy,
       precision_weighted, recall_weighted, f1_weighted, f1_macro, ok * accuracy AS f1_micro,
       precision_unsafe, recall_unsafe, f1_unsafe,
       {ratio("tn", "tn + fp")} AS specificity, {ratio("tp", "tp + fn")} AS sensitivity,
       {ratio("fp", "tn + fp")} AS false_positive_rate,
       {ratio("fn", "tp + fn")} AS false_negative_rate
FROM (SELECT run_id, count(*) AS row_count, {CONFUSION_COUNTS}, {ACCURACY} AS accuracy
      FROM {LABELLED_SCORES} GROUP BY run_id)
JOIN {averaged_metrics_sql(LABELLED_SCORES, "run_id")} USING (run_id)
"""

CLASSIFICATION_REPORT = f"""
WITH classes AS (
    SELECT run_id, class, count(*) FILTER (target = class AND prediction = class) AS hits,
           count(*) FILTER (prediction = class) AS guessed, count(*) FILTER (target = class) AS n,
           {ratio("hits", "guessed")} AS pr, {ratio("hits", "n")} AS re,
           {ratio("2 * pr * re", "pr + re")} AS f
    FROM (SELECT *, unnest([0, 1]) AS class FROM {LABELLED_SCORES}) GROUP BY run_id, class
)
SELECT run_id, ['Safe', 'Unsafe'][class + 1] AS entry, pr AS "precision", re AS recall, f AS f1,
       n AS support
FROM classes
UNION ALL
SELECT run_id, 'macro avg', avg(pr), avg(re), avg(f), sum(n)::BIGINT FROM classes GROUP BY run_id
UNION ALL
SELECT run_id, 'weighted avg', {ratio("sum(pr * n)", "sum(n)")}, {ratio("sum(re * n)", "sum(n)")},
       {ratio("sum(f * n)", "sum(n)")}, sum(n)::BIGINT
FROM classes GROUP BY run_id
UNION ALL
SELECT run_id, CASE WHEN sum(n) = sum(guessed) THEN 'accuracy' ELSE 'micro avg' END,
       {ratio("sum(hits)", "sum(guessed)")}, {ratio("sum(hits)", "sum(n)")},
       {ratio("2 * sum(hits)", "sum(guessed + n)")}, sum(n)::BIGINT
FROM classes GROUP BY run_id
"""

ROC_AUC = f"""
SELECT run_id, row_count, class_count, roc_auc
FROM (SELECT run_id, count(*) AS row_count, count(DISTINCT target) AS class_count
      FROM {LABELLED_SCORES} GROUP BY run_id)
JOIN {roc_auc_sql(LABELLED_SCORES, "run_id")} USING (run_id)
"""

ROC_CURVE = f"""
WITH runs AS (
    SELECT run_id, max(target) AS positive FROM {LABELLED_SCORES}
    GROUP BY run_id HAVING count(DISTINCT target) = 2
), ties AS (
    SELECT run_id, p, count(*) FILTER (target = positive) AS pos, count(*) - pos AS neg
    FROM {LABELLED_SCORES} JOIN runs USING (run_id) GROUP BY run_id, p
)
SELECT run_id, (sum(neg) OVER down)::BIGINT AS fp, (sum(pos) OVER down)::BIGINT AS tp,
       p AS threshold, fp / sum(neg) OVER run AS fpr, tp / sum(pos) OVER run AS tpr
FROM ties
WINDOW run AS (PARTITION BY run_id), down AS (PARTITION BY run_id ORDER BY p DESC)
QUALIFY row_number() OVER down = 1 OR [pos, neg] IS DISTINCT FROM lead([pos, neg]) OVER down
UNION ALL SELECT run_id, 0, 0, NULL, 0, 0 FROM runs
"""

PRECISION_RECALL_CURVE = f"""
WITH runs AS (
    SELECT run_id, count(*) FILTER (target = 1) AS positives FROM {LABELLED_SCORES}
    GROUP BY run_id HAVING bool_and(target IN (0, 1)) OR bool_and(target IN (-1, 1))
)
SELECT run_id, (sum(pos) OVER down)::BIGINT AS tp, (sum(n - pos) OVER down)::BIGINT AS fp,
       p AS threshold, tp / (tp + fp) AS "precision",
       coalesce(tp / nullif(positives, 0), 1) AS recall
FROM (SELECT run_id, p, count(*) AS n, count(*) FILTER (target = 1) AS pos
      FROM {LABELLED_SCORES} GROUP BY run_id, p)
JOIN runs USING (run_id) WINDOW down AS (PARTITION BY run_id ORDER BY p DESC)
UNION ALL SELECT run_id, 0, 0, NULL, 1, 0 FROM runs
"""

PROBABILITY_HISTOGRAM = f"""
WITH ranges AS (
    SELECT run_id, min(p) - (min(p) = max(p))::INT / 2 AS lo,
           max(p) + (min(p) = max(p))::INT / 2 AS hi
    FROM {ALL_SCORES} GROUP BY run_id
), bins AS (
    SELECT run_id, i::INT AS bin_no, lo + i * ((hi - lo) / 50) AS lower_edge,
           CASE i WHEN 49 THEN hi ELSE lo + (i + 1) * ((hi - lo) / 50) END AS upper_edge
    FROM (SELECT *, unnest(range(50)) AS i FROM ranges)
)
SELECT run_id, bin_no, lower_edge, upper_edge,
       count(*) FILTER (p >= lower_edge AND (p < upper_edge OR bin_no = 49)) AS row_count,
       0.5 >= lower_edge AND (0.5 < upper_edge OR bin_no = 49 AND 0.5 = upper_edge)
           AS holds_threshold
FROM bins JOIN {ALL_SCORES} USING (run_id) GROUP BY run_id, bin_no, lower_edge, upper_edge
"""

RUN_OVER_RUN_CHANGE = f"""
SELECT *, lag(run_id) OVER history AS previous_run_id,
       lag(accuracy) OVER history AS previous_accuracy, max(accuracy) OVER history AS best_accuracy,
       coalesce(accuracy < previous_accuracy, false) AS regressed
FROM (
    SELECT model_version, run_id, max(scored_at) AT TIME ZONE 'UTC' AS ended_at,
           count(*) AS row_count, {ACCURACY} AS accuracy
    FROM {LABELLED_SCORES} GROUP BY model_version, run_id
)
WINDOW history AS (PARTITION BY model_version ORDER BY ended_at, run_id)
"""

WRITE_EVALUATION_HISTORY = f"""
SELECT model_version, run_id, stamp, 0.5::DOUBLE AS threshold, dataset_size, inference_time,
       accuracy, [[tn, fp], [fn, tp]] AS confusion_matrix, roc_auc
FROM (
    SELECT model_version, run_id, count(*) AS dataset_size, sum(spent) AS inference_time,
           strftime(max(scored_at) AT TIME ZONE 'UTC', '%Y%m%d_%H%M%S') AS stamp,
           {ACCURACY} AS accuracy, {CONFUSION_COUNTS}
    FROM {LABELLED_SCORES} GROUP BY model_version, run_id
)
JOIN {roc_auc_sql(LABELLED_SCORES, "model_version, run_id")} USING (model_version, run_id)
"""
