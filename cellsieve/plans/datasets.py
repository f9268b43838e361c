"""Queries that score and profile dataset cells. Duplicate cells are counted once."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellsieve.defaults import MODEL_VERSION
from cellsieve.functions.text import words
from cellsieve.functions.times import utc_date
from cellsieve.jobs import score
from cellsieve.jobs.screen import screen_table
from cellsieve.models.store import load_model
from cellsieve.operators import findings, sketches, vocabulary
from cellsieve.operators.scoring import score_cells
from cellsieve.sources.snapshots import publish_snapshot
from cellsieve.sources.tables import read_table, get_table_path
from cellsieve.workspace import new_temp_path, run_concurrently

UPGRADED_VERSION = "v2.0"
MIN_WORD_FREQUENCY = 1 / 5000
SCREENED_TABLES = ("customer", "orders", "events", "pages")
LOCATION_COLUMNS = ["dataset_id", "row_no", "column_name"]


def score_dataset_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every cell with the saved model, write the scores to a table and read it back."""
    input_path = get_table_path(data_dir, "dataset_cells")
    output_path = new_temp_path(spark, "scores")
    return score.score_table(spark, input_path, data_dir, output_path).drop("error")


def dataset_unsafe_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a report of unsafe cell counts per dataset and column."""
    scored = score_cells(
        _read_cells(spark, data_dir), LOCATION_COLUMNS, load_model(spark, data_dir)
    )
    return publish_snapshot(
        findings.summarise_by_column(scored), new_temp_path(spark, "column-report")
    )


def top_unsafe_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dataset's ten highest-scoring flagged cells, with their location and text."""
    scored = score_cells(
        _read_cells(spark, data_dir),
        [*LOCATION_COLUMNS, "text"],
        load_model(spark, data_dir),
    )
    return findings.get_top_flagged_cells(scored).select(
        "dataset_id", "place", "cell_id", "row_no", "column_name", "text", "prob_unsafe"
    )


def rescore_cells_upgrade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the upgraded model's predictions into the current model's findings and return them."""
    cells = _read_cells(spark, data_dir)
    findings_path = new_temp_path(spark, "findings")
    for version in (MODEL_VERSION, UPGRADED_VERSION):
        merged_findings = score.update_findings(
            cells, load_model(spark, data_dir, version), version, findings_path
        )
    return merged_findings.drop("model_version")


def screen_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a verdict per row of four tables, writing passed and quarantined rows separately."""
    model = load_model(spark, data_dir)
    output_dir = new_temp_path(spark, "screened")

    def screen(table_name: str) -> DataFrame:
        df = spark.read.parquet(get_table_path(data_dir, table_name))
        verdicts = screen_table(df, model, f"{output_dir}/{table_name}").verdicts
        row_key = F.col("row")[df.columns[0]].cast("bigint").alias("row_key")
        return verdicts.select(
            F.lit(table_name).alias("table_name"), row_key, "*"
        ).drop("row")

    results = run_concurrently(
        spark, [partial(screen, name) for name in SCREENED_TABLES]
    )
    return reduce(DataFrame.union, results)


def scoring_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure load times, scoring time and rows per second while scoring all cells."""
    return score.measure_throughput(_read_cells(spark, data_dir), data_dir)


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each dataset's out-of-vocabulary rate against the saved vocabulary."""
    return vocabulary.compute_coverage(
        _read_cells(spark, data_dir), read_table(spark, data_dir, "vocab_tokens")
    )


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent out-of-vocabulary words using a sketch of bounded size."""
    tokens = read_table(spark, data_dir, "vocab_tokens")
    unknown_words = vocabulary.find_unknown_words(_read_cells(spark, data_dir), tokens)
    frequent_words = sketches.estimate_frequent_items(
        unknown_words, "word", MIN_WORD_FREQUENCY
    )
    return frequent_words.withColumnRenamed("total", "unknown_total")


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily and cumulative distinct word counts."""
    cell_words = (
        _read_cells(spark, data_dir)
        .where("read_at IS NOT NULL")
        .select(
            utc_date("read_at").alias("read_date"),
            F.explode(words("cell_text")).alias("word"),
        )
    )
    estimates = sketches.estimate_distinct_by_date(cell_words, "read_date", "word")
    return estimates.withColumnsRenamed(
        {"on_date": "day_words", "so_far": "total_words"}
    )


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate text length percentiles per dataset to help assess the truncation limit."""
    lengths = (
        _read_cells(spark, data_dir)
        .where("cell_text IS NOT NULL")
        .selectExpr("cell_id", "dataset_id", "length(cell_text) AS text_length")
        .distinct()
    )
    exact_aggs = [F.count("*").alias("cells"), F.max("text_length").alias("max_length")]
    return sketches.estimate_percentiles(
        lengths, ["dataset_id"], "text_length", [50, 90, 99], *exact_aggs
    )


def _read_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dataset_cells")
