"""Streaming jobs that update training data and word counts as labelled texts arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellsieve.models.word_weights import WORD_COUNTS_SCHEMA, NaiveBayes, count_words
from cellsieve.operators.cleaning import prepare_binary_training_texts
from cellsieve.sources import training_csv
from cellsieve.streaming.job import StreamJob
from cellsieve.streaming.tables import AppendTable, UpsertTable, merge_by
from cellsieve.workspace import cached


class TrainingTableJob(StreamJob):
    """Upserts the latest valid record for each id from a stream of training_files rows.

    The latest record is the last one in the file with the highest file_id, regardless of the order
    in which files arrive.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self._records = UpsertTable(
            spark, f"{output_dir}/records", training_csv.VALID_SCHEMA, self._latest
        )
        self._quarantine = AppendTable(
            spark, f"{output_dir}/quarantine", training_csv.REJECTED_SCHEMA
        )

    def parse(self, batch_df: DataFrame) -> DataFrame:
        """Parse a micro-batch into CSV records."""
        return training_csv.parse_records(batch_df)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(self.parse(batch_df)) as records_df:
            self._quarantine.add(
                training_csv.filter_rejected_records(records_df), batch_id
            )
            self._records.add(training_csv.filter_valid_records(records_df), batch_id)

    def read(self) -> DataFrame:
        return self._records.read().select("id", "label", "note", "file_id")

    def quarantine(self) -> DataFrame:
        """Return the invalid records with their source file and rejection reason."""
        return self._quarantine.read()

    @staticmethod
    def _latest(records_df: DataFrame) -> DataFrame:
        latest = F.max(F.struct(*training_csv.RECORD_KEY, "label", "note", "header"))
        return (
            records_df.groupBy("id")
            .agg(latest.alias("latest"))
            .select("id", "latest.*")
        )


class TrainingFolderJob(TrainingTableJob):
    """Maintains the training table from a stream of CSV file paths in a monitored directory."""

    def parse(self, batch_df: DataFrame) -> DataFrame:
        return training_csv.read_csv_paths(batch_df)


class WordCountsJob(StreamJob):
    """Trains naive Bayes incrementally by adding each batch's word counts to a table."""

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self._table = UpsertTable(
            spark,
            f"{output_dir}/word_counts",
            WORD_COUNTS_SCHEMA,
            merge_by(["word"], F.sum),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.add(count_words(prepare_binary_training_texts(batch_df)), batch_id)

    def read(self) -> DataFrame:
        return self._table.read()

    def model(self) -> NaiveBayes:
        """Build a classifier from the current word counts."""
        return NaiveBayes(self.read())
