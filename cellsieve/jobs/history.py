"""Evaluation history: one JSON record per logged run, partitioned by model version."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellsieve.defaults import THRESHOLD
from cellsieve.operators.trends import RUN_KEYS, build_run_records
from cellsieve.sources.snapshots import new_snapshot, get_snapshot_chain

HISTORY_SCHEMA = (
    "model_version string, run_id bigint, stamp string, threshold double, dataset_size bigint, "
    "inference_time double, accuracy double, confusion_matrix array<array<bigint>>, roc_auc double"
)
# Fields compared to detect changed runs. Sums are cast to float because their last digits vary.
CHANGE_DETECTION_EXPR = "(stamp, threshold, dataset_size, confusion_matrix, float(inference_time), float(roc_auc))"


def update_history(
    score_log_df: DataFrame, folder: str, threshold: float = THRESHOLD
) -> DataFrame:
    """Upsert the runs from a score log into the history and read back the full history.

    Only new and changed runs are written, and the latest revision of a run takes precedence. Runs
    that are no longer in the log are retained.
    """
    spark = score_log_df.sparkSession
    records_df = build_run_records(score_log_df, threshold)
    prior_snapshots = get_snapshot_chain(spark, folder)
    if prior_snapshots:
        fingerprint = F.expr(f"to_json({CHANGE_DETECTION_EXPR}) AS facts")
        existing_df = read_history(spark, folder).select(*RUN_KEYS, fingerprint)
        records_df = (
            records_df.select("*", fingerprint)
            .join(existing_df, existing_df.columns, "anti")
            .drop("facts")
        )
    with new_snapshot(spark, folder, prior_snapshots) as snapshot_dir:
        # Partition by a copy of model_version so the original column stays in each JSON record.
        output_df = records_df.selectExpr(
            "*", f"{len(prior_snapshots)} AS revision", "model_version AS version"
        )
        output_df.write.partitionBy("version").json(
            snapshot_dir, ignoreNullFields=False
        )
    return read_history(spark, folder)


def read_history(spark: SparkSession, folder: str) -> DataFrame:
    """Read the history, returning the latest record for each run."""
    snapshots = get_snapshot_chain(spark, folder)
    if not snapshots:
        raise FileNotFoundError(f"There is no evaluation history in {folder}")
    records_df = spark.read.schema(f"{HISTORY_SCHEMA}, revision int").json(
        snapshots, recursiveFileLookup=True
    )
    if len(snapshots) > 1:
        latest_record = F.max_by(F.struct(*records_df.columns), "revision").alias(
            "latest"
        )
        records_df = records_df.groupBy(*RUN_KEYS).agg(latest_record).select("latest.*")
    return records_df.drop("revision")
