"""DuckDB reference queries for the exact results of :mod:`cellsieve.plans.tokens`."""

from cellsieve.plans.shared_sql import tokens, words

_TRAINING_TEXTS = "(SELECT id, coalesce(label, 'nan') AS text FROM training_rows)"
_TEST_TEXTS = "(SELECT row_id, label AS text FROM test_rows WHERE label IS NOT NULL)"


def _token_id_sql(token: str) -> str:
    return f"(SELECT token_id FROM vocab_tokens WHERE token = '{token}')"


TOKENIZE_TEXTS = f"""
SELECT id, {words("text")} AS words, len(words)::INT AS word_count FROM {_TRAINING_TEXTS}
"""

BUILD_VOCABULARY = f"""
SELECT unnest(['[PAD]', '[UNK]', '[CLS]', '[SEP]']) AS token, unnest(range(4)) AS token_id,
       0::BIGINT AS occurrences
UNION ALL
SELECT word, 3 + row_number() OVER (ORDER BY count(*) DESC, word), count(*)
FROM (SELECT unnest({words("text")}) AS word FROM {_TRAINING_TEXTS}) GROUP BY word
"""

ENCODE_FIXED_LENGTH = f"""
SELECT id, count(*)::INT AS token_count,
       list_resize(list(token_id ORDER BY place), 512, {_token_id_sql("[PAD]")}) AS input_ids,
       list_resize(list(1), 512, 0) AS attention_mask
FROM {_TRAINING_TEXTS} JOIN {tokens(_TRAINING_TEXTS)} USING (text) GROUP BY id
"""

ENCODE_SUBWORDS = f"""
WITH RECURSIVE placed AS (
    SELECT row_id, unnest(ws) AS word, generate_subscripts(ws, 1) AS place
    FROM (SELECT row_id, {words("substr(text, 1, 512)")} AS ws FROM {_TEST_TEXTS})
), cutting AS (
    SELECT DISTINCT word, word AS rest, '' AS mark, []::BIGINT[] AS ids
    FROM placed WHERE length(word) <= 100
    UNION ALL
    SELECT word, substr(rest, max(size) + 1), '##', list_append(ids, arg_max(token_id, size))
    FROM (SELECT *, unnest(range(1, length(rest) + 1)) AS size FROM cutting)
    JOIN vocab_tokens ON token = mark || substr(rest, 1, size)
    GROUP BY word, rest, ids
), pieces AS (
    SELECT row_id, flatten(list(coalesce(ids, [{_token_id_sql("[UNK]")}]) ORDER BY place))[:510] AS ids
    FROM placed LEFT JOIN (FROM cutting WHERE rest = '') USING (word) GROUP BY row_id
)
SELECT row_id, input_ids,
       len(list_filter(input_ids, lambda i: i = unknown_id))::INT AS unknown_count
FROM (
    SELECT row_id, [{_token_id_sql("[CLS]")}] || coalesce(ids, []) || [{_token_id_sql("[SEP]")}] AS input_ids,
           {_token_id_sql("[UNK]")} AS unknown_id
    FROM {_TEST_TEXTS} LEFT JOIN pieces USING (row_id)
)
"""

DECODE_TOKEN_IDS = f"""
SELECT row_id, list(token_id ORDER BY place) AS input_ids,
       string_agg(token, ' ' ORDER BY place) AS decoded,
       len({words("text")}) <= 510 AND bool_and(token != '[UNK]') AS complete
FROM {_TEST_TEXTS} JOIN {tokens(_TEST_TEXTS)} USING (text) GROUP BY row_id, text
"""

DISPLAYABLE_VOCABULARY = r"""
SELECT token_id, token, embedding FROM vocab_tokens
WHERE token NOT LIKE '[%' AND regexp_full_match(token, '[\x00-\xff]*')
ORDER BY token_id LIMIT 200
"""
