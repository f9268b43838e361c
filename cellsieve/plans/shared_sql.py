"""DuckDB SQL fragments shared by the reference queries."""

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = "abcdefghijklmnopqrstuvwxyz"


def words(text: str) -> str:
    """Build a SQL expression that tokenizes ``text`` into a list of words and symbols."""
    return rf"regexp_extract_all(translate({text}, '{UPPER}', '{LOWER}'), '[a-z0-9]+|[^\x00-\x20]')"


def ratio(numerator: str, denominator: str) -> str:
    """Build a SQL division that returns 0 when the denominator is zero."""
    return f"coalesce(({numerator})::DOUBLE / nullif({denominator}, 0), 0)"


NOTE_DIGITS = r"regexp_extract(note, '^[\x09-\x0d ]*([+-]?[0-9]+)', 1)"
TARGET = f"""CASE
    WHEN {NOTE_DIGITS} = '' THEN 0
    WHEN try_cast({NOTE_DIGITS} AS BIGINT) IS NOT NULL THEN try_cast({NOTE_DIGITS} AS BIGINT)
    WHEN {NOTE_DIGITS} LIKE '-%' THEN -9223372036854775807 - 1
    WHEN note IS NOT NULL THEN 9223372036854775807
END"""

COMPLETE_ROWS = f"""(
    SELECT *, {TARGET} AS target, substr(label, 1, 512) AS text
    FROM test_rows WHERE label IS NOT NULL AND note IS NOT NULL
)"""
CORPUS = """(
    SELECT id, coalesce(label, 'nan') AS text, note::INT AS target
    FROM training_rows WHERE note IN (0, 1)
)"""
CELLS = "(SELECT DISTINCT *, substr(cell_text, 1, 512) AS text FROM dataset_cells)"

ALL_SCORES = """(
    SELECT score_id, run_id, model_version, row_id, scored_at, note AS target, NOT ok AS failed,
           CASE WHEN ok THEN prob_unsafe + 0 ELSE 0.5 END AS p,
           (ok AND prob_unsafe >= 0.5)::INT AS prediction,
           if(ok AND isfinite(elapsed_s) AND elapsed_s >= 0, elapsed_s, 0) AS spent
    FROM (SELECT *, coalesce(NOT isnan(prob_unsafe) AND prob_unsafe BETWEEN 0 AND 1, false) AS ok
          FROM score_log)
)"""
LABELLED_SCORES = f"(SELECT * FROM {ALL_SCORES} WHERE target IS NOT NULL)"
BINARY_SCORES = f"(SELECT * FROM {ALL_SCORES} WHERE target IN (0, 1) AND NOT failed)"

# Usable models as a list. Two-logit heads are reduced to one logit: the second minus the first.
USABLE_MODELS = """(
    SELECT list({
        model_version: model_version,
        weights: list_transform(
            head_weights[-1], lambda w, i: w::DOUBLE - (num_labels - 1) * head_weights[1][i]
        ),
        bias: head_bias[-1]::DOUBLE - (num_labels - 1) * head_bias[1]
    })
    FROM model_versions WHERE num_labels IN (1, 2) AND len(head_weights) > 0 AND len(head_bias) > 0
)"""

CONFUSION_COUNTS = """
    count(*) FILTER (target = 0 AND prediction = 0) AS tn,
    count(*) FILTER (target = 0 AND prediction = 1) AS fp,
    count(*) FILTER (target = 1 AND prediction = 0) AS fn,
    count(*) FILTER (target = 1 AND prediction = 1) AS tp"""
ACCURACY = "count(*) FILTER (target = prediction) / count(*)"
F1 = ratio("2 * tp", "2 * tp + fp + fn")

# All records parsed from the delivered CSV files. Line breaks and commas act as record and field
# delimiters only outside quotes, i.e. when preceded by an even number of quote characters.
CSV_RECORDS = r"""(
    WITH marked AS (
        SELECT file_id, array_to_string(list_transform(string_split(content, '"'), lambda part, i:
            CASE WHEN i % 2 = 0 THEN part
                 ELSE replace(regexp_replace(part, '\r?\n', chr(30), 'g'), ',', chr(31)) END
        ), '"') AS content
        FROM training_files
    ), lines AS (
        SELECT file_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
        FROM (SELECT file_id, string_split(content, chr(30)) AS parts FROM marked)
    ), parsed AS (
        SELECT file_id, line_no, list_transform(string_split(line, chr(31)), lambda x:
            CASE WHEN x LIKE '"%' THEN replace(substr(x, 2, length(x) - 2), '""', '"') ELSE x END
        ) AS f
        FROM lines WHERE line_no > 1 AND line != ''
    )
    SELECT file_id, line_no, try_cast(f[1] AS BIGINT) AS id, try_cast(f[3] AS INT) AS note,
           CASE WHEN f[2] NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan',
                                  '-NaN', '-nan', '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND',
                                  '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN f[2] END AS label,
           CASE WHEN len(f) != 3 THEN 'bad_fields'
                WHEN NOT regexp_full_match(f[1], '[0-9]{1,18}') THEN 'bad_id'
                WHEN f[3] NOT IN ('0', '1') THEN 'bad_note'
                ELSE 'valid' END AS outcome
    FROM parsed
)"""


def tokens(relation: str) -> str:
    """Build a subquery that explodes each distinct ``text`` into tokens and their positions."""
    return f"""(
        SELECT w.text, w.place, v.*
        FROM (
            SELECT text, unnest(ws) AS word, generate_subscripts(ws, 1) AS place
            FROM (SELECT text, ['[CLS]'] || {words("text")}[:510] || ['[SEP]'] AS ws
                  FROM (SELECT DISTINCT text FROM {relation} WHERE text IS NOT NULL))
        ) w
        LEFT JOIN vocab_tokens known ON known.token = w.word
        JOIN vocab_tokens v ON v.token = coalesce(known.token, '[UNK]')
    )"""


def probabilities(relation: str) -> str:
    """Build a subquery with each usable model's probability for each distinct text it can score."""
    return f"""(
        SELECT text, m.model_version, 1 / (1 + exp(-(m.bias + avg(product)))) AS probability
        FROM (
            SELECT text, m, list_dot_product(embedding::DOUBLE[], m.weights) AS product
            FROM (SELECT *, unnest({USABLE_MODELS}) AS m FROM {tokens(relation)})
        )
        GROUP BY text, m.model_version, m.bias
        HAVING count(product) = count(*)
    )"""


def scored(relation: str, version: str = "v1.0") -> str:
    """Build a subquery that scores ``text`` with a saved model, adding p, prediction and failed."""
    return f"""(
        SELECT r.*, coalesce(probability, 0.5) AS p, probability IS NULL AS failed,
               coalesce(probability >= 0.5, false)::INT AS prediction
        FROM {relation} r
        LEFT JOIN (FROM {probabilities(relation)} WHERE model_version = '{version}') USING (text)
    )"""


def roc_auc_sql(scores: str, group_keys: str) -> str:
    """Build a subquery for per-group rank-sum ROC AUC, treating the larger target as positive."""
    return f"""(
        SELECT {group_keys}, CASE WHEN count(DISTINCT target) = 2 THEN
            (sum(mid_rank) FILTER (positive) / count(*) FILTER (positive)
             - (count(*) FILTER (positive) + 1) / 2) / count(*) FILTER (NOT positive)
        END AS roc_auc
        FROM (
            SELECT *, target = max(target) OVER (PARTITION BY {group_keys}) AS positive,
                   (rank() OVER by_p + count(*) OVER by_p) / 2 AS mid_rank
            FROM {scores} WINDOW by_p AS (PARTITION BY {group_keys} ORDER BY p)
        )
        GROUP BY {group_keys}
    )"""


def averaged_metrics_sql(scores: str, key: str) -> str:
    """Build a subquery averaging each group's per-class metrics; non-binary groups get all zeros."""
    return f"""(
        WITH sides AS (
            SELECT {key}, target AS class, 1 AS actual, 0 AS guessed, target = prediction AS hit
            FROM {scores}
            UNION ALL SELECT {key}, prediction, 0, 1, false FROM {scores}
        ), classes AS (
            SELECT {key}, class, sum(actual) AS support,
                   {ratio("sum(hit::INT)", "sum(guessed)")} AS pr,
                   {ratio("sum(hit::INT)", "sum(actual)")} AS re,
                   {ratio("2 * pr * re", "pr + re")} AS f1
            FROM sides GROUP BY {key}, class
        )
        SELECT {key}, (count(*) = 1 OR count(*) = 2 AND bool_or(class = 1))::INT AS ok,
               ok * sum(pr * support) / sum(support) AS precision_weighted,
               ok * sum(re * support) / sum(support) AS recall_weighted,
               ok * sum(f1 * support) / sum(support) AS f1_weighted,
               ok * avg(f1) AS f1_macro,
               ok * sum(pr * (class = 1)::INT) AS precision_unsafe,
               ok * sum(re * (class = 1)::INT) AS recall_unsafe,
               ok * sum(f1 * (class = 1)::INT) AS f1_unsafe
        FROM classes GROUP BY {key}
    )"""
