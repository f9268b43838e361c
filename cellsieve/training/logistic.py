"""L2-regularised logistic regression with one weight per vocabulary word.

The vocabulary grows with the corpus, so the weights, gradient and L-BFGS history are stored as
columns of a DataFrame with one row per word. Vector-free L-BFGS needs only the dot products of
these columns and returns each step as a column expression (Chen, Wang and Zhou, 2014). The corpus
is tokenised once into dictionary-encoded blocks, and each pass exchanges one row per (word, block).

Training stops when the strong convexity bound puts the objective within ``TOLERANCE`` of the
minimum. Spark ML's estimator would hold all weights in one process, and needs hundreds of passes on
unscaled word features, compared with 5 to 60 here.
"""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellsieve.defaults import WEIGHT_DECAY
from cellsieve.functions import batch_math
from cellsieve.functions.batch_words import list_lengths, split_by_sizes, split_words
from cellsieve.functions.probability import log_loss
from cellsieve.models.word_weights import BIAS_TOKEN, WordWeights
from cellsieve.operators.lookup import Lookup
from cellsieve.operators.passes import single_pass
from cellsieve.workspace import materialize, run_concurrently, stage_to_parquet

log = logging.getLogger(__name__)

# Maximum optimality gap at convergence, relative to the objective.
TOLERANCE = 1e-6
# A fit that needs more passes than this fails, and nothing is saved.
MAX_PASSES = 500
# Top-N words whose co-occurrence is used for preconditioning. Affects only convergence speed.
COUPLED_WORDS = 128
LBFGS_HISTORY_SIZE = 12

BLOCK_SCHEMA = (
    "words array<string>, text_counts array<bigint>, codes array<int>, sizes array<int>, "
    "targets array<int>"
)
# L-BFGS history: recent weight deltas and the corresponding gradient deltas, oldest first.
WEIGHT_DELTA_COLUMNS = [f"move_{i}" for i in range(LBFGS_HISTORY_SIZE)]
GRADIENT_DELTA_COLUMNS = [f"change_{i}" for i in range(LBFGS_HISTORY_SIZE)]
GRADIENT_COLUMNS = [*GRADIENT_DELTA_COLUMNS, "gradient"]
NUMERIC_COLUMNS = [
    *WEIGHT_DELTA_COLUMNS,
    *GRADIENT_COLUMNS,
    "weight",
    "curvature",
    "loss",
]


@dataclass(frozen=True)
class LogisticFits:
    """One fit per weight decay. ``table`` has word, text_count and ``weights``, indexed by fit."""

    table: DataFrame
    objectives: list[float | None]

    def model(self, fit: int) -> WordWeights:
        """Return the fitted model at index ``fit``."""
        return WordWeights(
            self.table.selectExpr("word", "text_count", f"weights[{fit}] AS weight")
        )

    def losses(self, texts: DataFrame, key: Sequence[str]) -> list[float | None]:
        """Return each fit's mean log loss on texts with a binary target (None for empty input)."""
        zeros = [0.0] * len(self.objectives)
        lookup = Lookup(self.table.select("word", "weights"))
        biases = lookup.entries([BIAS_TOKEN]).get(BIAS_TOKEN, zeros)
        mean_losses = [
            F.avg(log_loss(f"sums[{i}] + {bias}D", "target"))
            for i, bias in enumerate(biases)
        ]
        sums_df = lookup.with_word_sums(texts, key, "sums", zeros, distinct=True)
        return list(sums_df.agg(*mean_losses).first())


def fit_logistic(
    texts: DataFrame, decays: Sequence[float] = (WEIGHT_DECAY,)
) -> LogisticFits:
    """Minimise mean log loss plus ``decay / 2`` times the squared word weights, for each decay.

    A text's log odds are an unpenalised bias plus the weights of its distinct words.
    """
    corpus = _Corpus(texts)
    fits = run_concurrently(
        texts.sparkSession, [partial(_fit, corpus, decay) for decay in decays]
    )
    join_keys = ["word", "text_count"]
    weight_cols = [f"weight_{fit}" for fit in range(len(fits))]
    weight_dfs = [
        df.select(*join_keys, F.col("weight").alias(name))
        for (df, _), name in zip(fits, weight_cols)
    ]
    joined_df = reduce(lambda left, right: left.join(right, join_keys), weight_dfs)
    weights_df = stage_to_parquet(
        joined_df.select(*join_keys, F.array(weight_cols).alias("weights"))
    )
    return LogisticFits(weights_df, [objective for _, objective in fits])


class _Corpus:
    """Training data shared by all fits.

    Holds the tokenised ``blocks``, the initial optimiser state (``start``) and the cosine
    similarities between the coupled words (``cosines``).
    """

    def __init__(self, texts: DataFrame):
        blocks_df = texts.selectExpr("text", "int(target)").mapInArrow(
            _tokenise, BLOCK_SCHEMA
        )
        self.blocks = stage_to_parquet(
            blocks_df.withColumn("block", F.monotonically_increasing_id())
        )
        counts_df = self.blocks.selectExpr(
            "inline(arrays_zip(words, text_counts)) AS (word, n)"
        )
        vocab_df = stage_to_parquet(
            counts_df.groupBy("word").agg(F.sum("n").alias("text_count"))
        )
        top_rows = vocab_df.orderBy(F.desc("text_count"), "word").take(COUPLED_WORDS)
        self.row_count = top_rows[0].text_count if top_rows else 0

        coupled_words = [row.word for row in top_rows]
        rank = (
            F.array_position(F.lit(coupled_words).cast("array<string>"), F.col("word"))
            - 1
        )
        self.start = vocab_df.withColumns(
            {"rank": rank} | dict.fromkeys(NUMERIC_COLUMNS, F.lit(0.0))
        )
        if coupled_words:
            co_occurrences = single_pass(
                self.blocks, _count_co_occurrences, coupled_words
            ).reshape(len(coupled_words), -1)
            self.cosines = co_occurrences / np.sqrt(
                np.outer(*[co_occurrences.diagonal()] * 2)
            )

    def moved(self, state_df: DataFrame, step_expr: str, decay: float) -> DataFrame:
        """Apply a step, recompute loss and derivatives in one pass, and return the new state."""
        # Initialise the latest gradient delta to -gradient; the aggregation adds the new gradient.
        history = dict(
            zip(
                WEIGHT_DELTA_COLUMNS[:-1] + GRADIENT_DELTA_COLUMNS,
                [*WEIGHT_DELTA_COLUMNS[1:], *GRADIENT_DELTA_COLUMNS[1:], "-gradient"],
            )
        )
        # Select the step last: each later alias of a column it uses doubles Spark's constraint set.
        history[WEIGHT_DELTA_COLUMNS[-1]] = step_expr
        trial_df = state_df.selectExpr(
            "word",
            "text_count",
            "rank",
            "weight",
            *(f"{v} AS {k}" for k, v in history.items()),
        ).withColumn("weight", F.expr(f"weight + {WEIGHT_DELTA_COLUMNS[-1]}"))
        lookup = Lookup(trial_df.select("word", "weight"))
        weighted_df = lookup.with_values(
            self.blocks, ["block"], "weights", F.col("words")
        )
        derivatives_df = weighted_df.mapInArrow(
            _compute_derivatives,
            "word string, slope double, curvature double, loss double",
        )
        penalty = f"IF(word = '{BIAS_TOKEN}', 0D, {decay}D) * sum(weight)"
        gradient = f"sum(slope) / {self.row_count} + {penalty}"
        agg_exprs = {name: f"sum({name})" for name in trial_df.columns[1:]} | {
            GRADIENT_DELTA_COLUMNS[
                -1
            ]: f"sum({GRADIENT_DELTA_COLUMNS[-1]}) + {gradient}",
            "gradient": gradient,
            "curvature": f"sum(curvature) / {self.row_count}",
            "loss": f"sum(loss) / {self.row_count} + {penalty} * sum(weight) / 2",
        }
        by_word = trial_df.unionByName(
            derivatives_df, allowMissingColumns=True
        ).groupBy("word")
        return materialize(
            by_word.agg(*(F.expr(f"{v} AS {k}") for k, v in agg_exprs.items()))
        )


class _DotProducts:
    """Dot products of the state columns and preconditioned coupled-word rows for an L-BFGS step."""

    def __init__(self, state_df: DataFrame, cosines: np.ndarray, decay: float):
        self._decay = decay
        num_cols = len(NUMERIC_COLUMNS)
        sums = single_pass(
            state_df.select("rank", *NUMERIC_COLUMNS),
            _compute_dot_products,
            (len(cosines), decay),
        )
        totals, gram, scaled_gram, coupled_rows = np.split(
            sums.reshape(-1, num_cols), [1, 1 + num_cols, 1 + 2 * num_cols]
        )
        grad_cols = slice(
            LBFGS_HISTORY_SIZE, LBFGS_HISTORY_SIZE + len(GRADIENT_COLUMNS)
        )
        grad_idx = NUMERIC_COLUMNS.index("gradient")
        self.objective = float(totals[0, NUMERIC_COLUMNS.index("loss")])
        self.gap = gram[grad_idx, grad_idx] / (2 * decay)
        self._moves_by_slopes = gram[:LBFGS_HISTORY_SIZE, grad_cols]
        #: First-order estimate of the change in the objective from the last step.
        self.promised = self._moves_by_slopes[-1, -1] - self._moves_by_slopes[-1, -2]

        sqrt_diag = np.sqrt(coupled_rows[:, NUMERIC_COLUMNS.index("curvature")])
        approx_hessian = cosines * np.outer(sqrt_diag, sqrt_diag) + decay * np.eye(
            len(sqrt_diag)
        )
        self._solved = np.linalg.solve(approx_hessian, coupled_rows[:, grad_cols])
        self._preconditioned = (
            scaled_gram[grad_cols, grad_cols]
            + coupled_rows[:, grad_cols].T @ self._solved
        )

    def next_move(self) -> str:
        """Run the L-BFGS two-loop recursion on column coefficients and return the step as SQL."""
        # Standard notation: s = weight delta, y = gradient delta, h = preconditioner.
        sy = self._moves_by_slopes
        yhy = self._preconditioned
        pairs = [i for i in range(LBFGS_HISTORY_SIZE) if sy[i, i] > 0]
        grad_coeffs, step_coeffs = np.append(
            np.zeros(LBFGS_HISTORY_SIZE), 1.0
        ), np.zeros(LBFGS_HISTORY_SIZE)
        for i in reversed(pairs):
            grad_coeffs[i] = -(sy[i] @ grad_coeffs) / sy[i, i]
        alphas = -grad_coeffs
        if pairs:
            grad_coeffs *= sy[pairs[-1], pairs[-1]] / yhy[pairs[-1], pairs[-1]]
        for i in pairs:
            y_dot_direction = yhy[i] @ grad_coeffs + step_coeffs @ sy[:, i]
            step_coeffs[i] = alphas[i] - y_dot_direction / sy[i, i]

        def build_weighted_sum(coeffs: np.ndarray, columns: list[str]) -> str:
            return " + ".join(
                f"{coeff}D * {column}" for coeff, column in zip(coeffs, columns)
            )

        coupled_literals = ", ".join(
            f"{value}D" for value in self._solved @ grad_coeffs
        )
        diagonal_expr = f"({build_weighted_sum(grad_coeffs, GRADIENT_COLUMNS)}) / (curvature + {self._decay}D)"
        preconditioned = (
            f"coalesce(get(array({coupled_literals}), int(rank)), {diagonal_expr})"
        )
        return f"-({preconditioned} + {build_weighted_sum(step_coeffs, WEIGHT_DELTA_COLUMNS)})"


def _fit(corpus: _Corpus, decay: float) -> tuple[DataFrame, float | None]:
    """Run L-BFGS to convergence and return the final per-word state and objective."""
    state_df = corpus.start
    objective = np.inf
    step_expr = "0D"
    if not corpus.row_count:
        return state_df, None
    for num_passes in range(1, MAX_PASSES + 1):
        trial_df = corpus.moved(state_df, step_expr, decay)
        products = _DotProducts(trial_df, corpus.cosines, decay)
        if products.objective > objective + 1e-4 * products.promised:
            step_expr = f"0.3D * {step_expr}"
        elif products.gap > TOLERANCE * products.objective:
            state_df = trial_df
            objective = products.objective
            step_expr = products.next_move()
        else:
            log.info(
                "The fit with weight decay %g converged in %d passes", decay, num_passes
            )
            return trial_df, products.objective
    raise RuntimeError(
        f"The fit with weight decay {decay} did not converge in {MAX_PASSES} passes"
    )


def _tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Encode each batch as one block. ``codes`` index ``words``, whose last entry is the bias."""
    for batch in batches:
        word_lists = split_words(batch["text"], distinct=True)
        encoded = word_lists.flatten().cast(pa.string()).dictionary_encode()
        end_offsets = word_lists.offsets.to_numpy()[1:]
        codes = np.insert(
            encoded.indices.to_numpy(), end_offsets, len(encoded.dictionary)
        )
        columns = {
            "words": pa.concat_arrays([encoded.dictionary, pa.array([BIAS_TOKEN])]),
            "text_counts": pa.array(np.bincount(codes)),
            "codes": pa.array(codes),
            "sizes": pa.array(list_lengths(word_lists) + 1),
            "targets": batch["target"],
        }
        yield pa.record_batch(
            {k: split_by_sizes(v, np.array([len(v)])) for k, v in columns.items()}
        )


def _iter_blocks(
    batch: pa.RecordBatch,
) -> Iterator[tuple[dict, np.ndarray, np.ndarray]]:
    """Yield each block's arrays by name, plus the text index and code of every word occurrence."""
    for row in batch.drop_columns("block").to_struct_array():
        block = {name: value.values for name, value in row.items()}
        sizes = block["sizes"].to_numpy()
        yield block, np.repeat(np.arange(len(sizes)), sizes), block["codes"].to_numpy()


def _count_co_occurrences(
    batch: pa.RecordBatch, coupled_words: list[str]
) -> np.ndarray:
    counts = np.zeros((len(coupled_words), len(coupled_words)))
    for block, text_indices, codes in _iter_blocks(batch):
        ranks = (
            pc.index_in(block["words"], pa.array(coupled_words))
            .fill_null(-1)
            .to_numpy()[codes]
        )
        indicators = np.zeros((len(block["sizes"]), len(coupled_words)), np.float32)
        indicators[text_indices[ranks >= 0], ranks[ranks >= 0]] = 1
        counts += indicators.T @ indicators
    return counts.ravel()


def _compute_derivatives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the first and second derivatives of the log loss per word in each block.

    The block's total loss is stored in the bias row.
    """
    for batch in batches:
        for block, text_indices, codes in _iter_blocks(batch):
            targets, loss = block["targets"].to_numpy(), np.zeros(len(block["words"]))
            logits = np.bincount(text_indices, block["weights"].to_numpy()[codes])
            p, loss[-1] = (
                batch_math.sigmoid(logits),
                batch_math.log_loss(logits, targets).sum(),
            )
            gradient, curvature = (
                np.bincount(codes, x[text_indices]) for x in (p - targets, p * (1 - p))
            )
            yield pa.record_batch(
                {
                    "word": block["words"],
                    "slope": gradient,
                    "curvature": curvature,
                    "loss": loss,
                }
            )


def _compute_dot_products(
    batch: pa.RecordBatch, params: tuple[int, float]
) -> np.ndarray:
    """Stack the column sums, Gram matrix, uncoupled words' scaled Gram matrix and coupled rows."""
    num_coupled, decay = params
    rank = batch["rank"].to_numpy()
    matrix = np.column_stack([batch[name] for name in NUMERIC_COLUMNS])
    scale = (rank < 0) / (batch["curvature"].to_numpy() + decay)
    coupled_rows = np.zeros((num_coupled, len(NUMERIC_COLUMNS)))
    coupled_rows[rank[rank >= 0]] = matrix[rank >= 0]
    parts = [
        matrix.sum(axis=0),
        matrix.T @ matrix,
        matrix.T * scale @ matrix,
        coupled_rows,
    ]
    return np.vstack(parts).ravel()
