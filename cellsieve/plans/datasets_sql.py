"""DuckDB SQL reference queries for the exact results of :mod:`cellsieve.plans.datasets`."""

from cellsieve.plans.shared_sql import CELLS, ratio, scored, words

SCORE_DATASET_CELLS = f"""
SELECT cell_id, dataset_id, p AS prob_unsafe, prediction, failed FROM {scored(CELLS)}
"""

DATASET_UNSAFE_REPORT = f"""
SELECT dataset_id, column_name, count(*) AS cells, count(*) FILTER (failed) AS failed,
       count(*) FILTER (prediction = 1) AS flagged, 100 * flagged / cells AS flagged_pct,
       avg(p) AS mean_prob, max(p) AS max_prob,
       min(row_no) FILTER (prediction = 1) AS first_flagged_row
FROM {scored(CELLS)} GROUP BY dataset_id, column_name
"""

TOP_UNSAFE_CELLS = f"""
SELECT dataset_id,
       (row_number() OVER (PARTITION BY dataset_id ORDER BY round(p, 9) DESC, cell_id))::INT
           AS place,
       cell_id, row_no, column_name, text, p AS prob_unsafe
FROM {scored(CELLS)} WHERE prediction = 1 QUALIFY place <= 10
"""

RESCORE_CELLS_UPGRADE = f"""
SELECT cell_id, earlier.dataset_id,
       CASE WHEN earlier.prediction = 0 THEN 'new' WHEN later.prediction = 0 THEN 'cleared'
            ELSE 'confirmed' END AS status,
       later.p AS prob_unsafe, CASE WHEN earlier.prediction = 1 THEN earlier.p END AS previous_prob
FROM {scored(CELLS)} earlier JOIN {scored(CELLS, "v2.0")} later USING (cell_id)
WHERE earlier.prediction = 1 OR later.prediction = 1
"""

VOCABULARY_COVERAGE = f"""
WITH split AS (
    SELECT dataset_id, {words("cell_text")} AS ws FROM {CELLS} WHERE cell_text IS NOT NULL
), sizes AS (
    SELECT dataset_id, count(*) AS cells, sum(len(ws))::BIGINT AS word_count,
           count(*) FILTER (len(ws) > 510) AS overlong_cells
    FROM split GROUP BY dataset_id
), unknown_words AS (
    FROM (SELECT dataset_id, unnest(ws) AS word FROM split) ANTI JOIN vocab_tokens ON word = token
)
SELECT dataset_id, cells, word_count, count(word) AS unknown_count,
       count(DISTINCT word) AS distinct_unknown,
       {ratio("count(word)", "word_count")} AS unknown_share, overlong_cells
FROM sizes LEFT JOIN unknown_words USING (dataset_id)
GROUP BY dataset_id, cells, word_count, overlong_cells
"""
