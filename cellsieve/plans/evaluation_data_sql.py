"""DuckDB SQL reference queries for :mod:`cellsieve.plans.evaluation_data`."""

from cellsieve.plans.shared_sql import COMPLETE_ROWS, NOTE_DIGITS

LOAD_TEST_ROWS = f"SELECT row_id, test_set, label, target FROM {COMPLETE_ROWS}"

TRUNCATE_TEST_TEXTS = f"""
SELECT row_id, text, length(label)::INT AS original_length, length(text)::INT AS final_length,
       length(label) > 512 AS truncated
FROM {COMPLETE_ROWS}
"""

NULL_DROP_REPORT = """
SELECT test_set, count(*) AS total_rows,
       count(*) - count(label) AS null_labels, count(*) - count(note) AS null_notes,
       count(*) - count(label || note) AS dropped_rows, count(label || note) AS kept_rows,
       100 * dropped_rows / total_rows AS dropped_pct
FROM test_rows GROUP BY test_set
"""

NOTE_CAST_AUDIT = rf"""
SELECT test_set, note, target,
       CASE WHEN {NOTE_DIGITS} = '' THEN 'no_number'
            WHEN try_cast({NOTE_DIGITS} AS BIGINT) IS NULL THEN 'clamped'
            WHEN regexp_full_match(note, '[\x09-\x0d ]*[+-]?[0-9]+[\x09-\x0d ]*') THEN 'integer'
            ELSE 'prefix' END AS kind,
       count(*) AS row_count
FROM {COMPLETE_ROWS} GROUP BY test_set, note, target
"""

TARGET_DOMAIN_CHECK = f"""
SELECT test_set,
       list_sort(list_distinct(list(target))) AS targets,
       count(DISTINCT target) AS class_count,
       count(*) FILTER (target NOT IN (0, 1)) AS stray_rows,
       targets != [0, 1] AS not_binary, class_count < 2 AS too_few_classes
FROM (SELECT DISTINCT test_set FROM test_rows) LEFT JOIN {COMPLETE_ROWS} USING (test_set)
GROUP BY test_set
"""

LABEL_DISTRIBUTION = f"""
SELECT test_set, target, CASE target WHEN 0 THEN 'SAFE' ELSE 'UNSAFE' END AS class_name,
       count(*) AS row_count, 100 * count(*) / sum(count(*)) OVER (PARTITION BY test_set) AS pct
FROM {COMPLETE_ROWS} GROUP BY test_set, target
"""

TEXT_LENGTH_REPORT = f"""
SELECT test_set, count(*) AS dataset_size, avg(length(label)) AS mean_original_length,
       count(*) FILTER (text != label) AS truncated_count, avg(length(text)) AS mean_final_length
FROM {COMPLETE_ROWS} GROUP BY test_set
"""
