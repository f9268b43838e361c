"""Streaming jobs that score dataset cells.

Duplicates can arrive arbitrarily late, so a watermark cannot bound the deduplication state.
However, a duplicate has the same ``read_at`` as the original. Both jobs therefore keep no streaming
state and deduplicate against only the date partitions that a batch touches.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellsieve.defaults import THRESHOLD
from cellsieve.models.base import Model
from cellsieve.operators.findings import CELL_COUNTS, FLAGGED_PCT
from cellsieve.operators.scoring import prepare_cell_texts, score_cells, score_texts
from cellsieve.streaming.job import StreamJob
from cellsieve.streaming.tables import AppendTable, UpsertTable, merge_by
from cellsieve.workspace import cached


class FindingsJob(StreamJob):
    """Appends flagged cells and scoring failures to a table, deduplicated by cell_id."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        model: Model,
        threshold: float = THRESHOLD,
    ):
        super().__init__(spark, output_dir)
        self._model, self._threshold = model, threshold
        schema = (
            "cell_id bigint, dataset_id bigint, row_no bigint, column_name string, "
            "read_at timestamp, prob_unsafe double, error string"
        )
        self._table = AppendTable(
            spark, f"{output_dir}/findings", schema, dated_by="read_at"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        columns = ["dataset_id", "row_no", "column_name", "read_at"]
        scored_df = score_cells(batch_df, columns, self._model, self._threshold)
        flagged_or_failed_df = scored_df.where("prediction = 1 OR failed").drop(
            "logit", "prediction", "failed"
        )
        with cached(flagged_or_failed_df) as findings_df:
            days = self._table.days_of(findings_df)
            existing_df = self._table.read(days, before=batch_id)
            self._table.add(
                findings_df.join(existing_df, "cell_id", "anti"), batch_id, days
            )

    def read(self) -> DataFrame:
        return self._table.read().where("error IS NULL").drop("error")

    def failures(self) -> DataFrame:
        """Return the cells that could not be scored, with the reason in ``error``."""
        return self._table.read().where("error IS NOT NULL").drop("prob_unsafe")


class HourlyVerdictsJob(StreamJob):
    """Counts total, failed and flagged cells per UTC hour of ``read_at``, including all late data.

    A bitmap table stores one bit per cell and outcome, in blocks of 64 ids. Setting a bit is
    idempotent, so duplicates are removed before the shuffle. Each batch recomputes counts only for
    the hours it touches.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        model: Model,
        threshold: float = THRESHOLD,
    ):
        super().__init__(spark, output_dir)
        self._model, self._threshold = model, threshold
        schema = ", ".join(
            ["hour_start timestamp", *(f"{name} bigint" for name in CELL_COUNTS)]
        )
        self._unite = merge_by(["hour_start", "block"], F.bit_or)
        self._ledger = UpsertTable(
            spark,
            f"{output_dir}/ledger",
            f"{schema}, block bigint",
            self._unite,
            dated_by="hour_start",
        )
        # Hourly counts never decrease, so the maximum is the latest value.
        self._hours = UpsertTable(
            spark, f"{output_dir}/hours", schema, merge_by(["hour_start"], F.max)
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        texts_df = prepare_cell_texts(
            batch_df.where("read_at IS NOT NULL"), ["read_at"]
        )
        bitmask = "shiftleft(1L, int(cell_id & 63))"
        cell_bits_df = score_texts(
            texts_df, ["cell_id"], self._model, self._threshold
        ).selectExpr(
            "timestamp_seconds(floor(unix_seconds(read_at) / 3600) * 3600) AS hour_start",
            "shiftright(cell_id, 6) AS block",
            *(
                f"IF({cond}, {bitmask}, 0L) AS {name}"
                for name, cond in CELL_COUNTS.items()
            ),
        )
        with cached(self._unite(cell_bits_df)) as bitmaps_df:
            days = self._ledger.days_of(bitmaps_df)
            hour_starts = bitmaps_df.agg(
                F.collect_set(F.unix_seconds("hour_start"))
            ).first()[0]
            self._ledger.add(bitmaps_df, batch_id, days)
        hours_sql = ", ".join(
            f"timestamp_seconds({epoch_seconds})" for epoch_seconds in hour_starts
        )
        hourly_counts_df = (
            self._ledger.read(days)
            .where(f"hour_start IN ({hours_sql or 'NULL'})")
            .groupBy("hour_start")
            .agg(*(F.sum(F.bit_count(name)).alias(name) for name in CELL_COUNTS))
        )
        self._hours.add(hourly_counts_df, batch_id)

    def read(self) -> DataFrame:
        return self._hours.read().selectExpr("*", FLAGGED_PCT)
