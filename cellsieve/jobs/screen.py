"""Screen a table of any schema, passing clean rows through and quarantining unsafe ones.

Each run writes a snapshot with the Parquet tables ``passed`` and ``held``. They are published
atomically and replace those of earlier runs, so every row is in exactly one of them.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cellsieve.defaults import THRESHOLD
from cellsieve.functions.probability import FALLBACK_PROBABILITY
from cellsieve.functions.text import truncate_text
from cellsieve.models.base import Model
from cellsieve.operators.scoring import with_probability
from cellsieve.sources.snapshots import new_snapshot
from cellsieve.workspace import run_concurrently, stage_to_parquet


@dataclass(frozen=True)
class ScreeningResult:
    """A run's snapshot folder, its two published tables, and :func:`compute_row_verdicts` output."""

    folder: str
    passed: DataFrame
    held: DataFrame
    verdicts: DataFrame


def compute_row_verdicts(
    df: DataFrame, model: Model, threshold: float = THRESHOLD
) -> DataFrame:
    """Score each non-null value of each string column independently, without shuffling the rows.

    Returns the original ``row`` as a struct, with unsafe_columns, failed_columns, max_prob and
    ``held``. A value that cannot be scored gets probability 0.5 and does not quarantine its row.
    """
    string_cols = sorted(
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    )
    scored_df = df.select(
        F.struct("*").alias("row"), F.monotonically_increasing_id().alias("id")
    )
    if not model.is_cheap:
        scored_df = stage_to_parquet(scored_df)
    scores = []
    for index, name in enumerate(string_cols):
        text = F.col("row")[name]
        prob_col = f"probability_{index}"
        scored_df = with_probability(
            scored_df.withColumn("text", truncate_text(text)), ["id"], model, prob_col
        )
        score = F.struct(F.lit(name).alias("name"), F.col(prob_col).alias("p"))
        scores.append(F.when(text.isNotNull(), score))

    def probability_or_fallback(score: Column) -> Column:
        return F.coalesce(score["p"], F.lit(FALLBACK_PROBABILITY))

    score_array = F.array_compact(
        F.array(*scores).cast("array<struct<name: string, p: double>>")
    )
    verdicts_df = scored_df.withColumn("values", score_array).select(
        "row",
        F.filter("values", lambda score: score["p"] >= threshold)["name"].alias(
            "unsafe_columns"
        ),
        F.filter("values", lambda score: score["p"].isNull())["name"].alias(
            "failed_columns"
        ),
        F.array_max(F.transform("values", probability_or_fallback)).alias("max_prob"),
    )
    return verdicts_df.withColumn("held", F.size("unsafe_columns") > 0)


def screen_table(
    df: DataFrame, model: Model, output: str, threshold: float = THRESHOLD
) -> ScreeningResult:
    """Write clean rows unchanged to ``passed``, and unsafe rows plus ``unsafe_columns`` to ``held``.

    If that column name collides with an input column, it is prefixed with underscores.
    """
    spark = df.sparkSession
    verdicts_df = stage_to_parquet(compute_row_verdicts(df, model, threshold))
    unsafe_alias = "unsafe_columns"
    while unsafe_alias in map(str.lower, df.columns):
        unsafe_alias = f"_{unsafe_alias}"
    tables = {
        "passed": verdicts_df.where("NOT held").select("row.*"),
        "held": verdicts_df.where("held").select(
            "row.*", F.col("unsafe_columns").alias(unsafe_alias)
        ),
    }
    with new_snapshot(spark, output) as folder:
        writes = [
            partial(table.write.parquet, f"{folder}/{name}")
            for name, table in tables.items()
        ]
        run_concurrently(spark, writes)
    passed_df, held_df = (
        spark.read.schema(tables[n].schema).parquet(f"{folder}/{n}") for n in tables
    )
    return ScreeningResult(folder, passed_df, held_df, verdicts_df)
