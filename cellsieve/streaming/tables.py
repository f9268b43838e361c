"""Parquet streaming sinks with exactly-once micro-batch writes.

Rewriting a table on every micro-batch gets more expensive as it grows, while never rewriting it
leaves one directory per batch. These tables use tiered compaction instead: every second write
compacts the previous one, every fourth the previous three, and so on. After n writes, a row has
been rewritten at most log2(n) times, and a reader opens that many directories. If a table is
partitioned by date, a write only affects the partitions present in its batch.

Each batch has its own directory with a manifest of the current data. A replayed batch starts from
the same manifest as its previous attempt and supersedes it, so writes are idempotent.
"""

import json
from bisect import bisect_left
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellsieve.functions.times import utc_date
from cellsieve.sources import files
from cellsieve.sources.snapshots import get_latest_snapshot, new_snapshot

MANIFEST_FILE = "_contents.json"
NULL_DATE_PARTITION = "none"

#: Maps each date partition to its current segments as (directory, write count), oldest first.
Manifest = dict[str, list[tuple[str, int]]]


class AppendTable:
    """An append-only table, optionally partitioned by the UTC date of the ``dated_by`` column."""

    def __init__(
        self,
        spark: SparkSession,
        table_path: str,
        schema: str,
        dated_by: str | None = None,
    ):
        self._spark = spark
        self._folder = table_path
        self._schema = schema
        self._dated_by = dated_by

    def days_of(self, df: DataFrame) -> list[str]:
        """Return the date partitions in ``df``, using ``NULL_DATE_PARTITION`` for undated rows."""
        if self._dated_by is None:
            return [NULL_DATE_PARTITION]
        return [day for (day,) in df.select(self._day()).distinct().collect()]

    def add(
        self, df: DataFrame, batch_id: int, days: Sequence[str] | None = None
    ) -> None:
        """Write a micro-batch. Pass ``days`` from :meth:`days_of` to avoid an extra scan."""
        manifest = self._contents(batch_id)
        paths_to_compact = []
        write_counts = {}
        for day in self.days_of(df) if days is None else days:
            segments, write_counts[day] = manifest.setdefault(day, []), 1
            while segments and segments[-1][1] <= write_counts[day]:
                path, count = segments.pop()
                paths_to_compact.append(path)
                write_counts[day] += count
        if paths_to_compact:
            df = df.unionByName(self._read_folders(paths_to_compact))
        output_df = self._merge(df).withColumn("day", self._day())
        if self._dated_by:
            output_df = output_df.hint("rebalance", "day")
        with new_snapshot(self._spark, self._batch_folder(batch_id)) as snapshot:
            output_df.write.partitionBy("day").parquet(snapshot)
            entries = files.list_directory(self._spark, snapshot)
            relative_path = snapshot[len(self._folder) :]
            for day in write_counts.keys() & {
                name.removeprefix("day=") for name in entries
            }:
                manifest[day].append((f"{relative_path}/day={day}", write_counts[day]))
            files.write_bytes(
                self._spark,
                f"{snapshot}/{MANIFEST_FILE}",
                json.dumps(manifest).encode(),
            )

    def read(
        self, days: Sequence[str] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the given date partitions, or all of them, as of the last committed batch.

        If ``before`` is given, read the table as it was before that batch id.
        """
        manifest = self._contents(self._batch_count() if before is None else before)
        partitions = [
            manifest.get(day, []) for day in (manifest if days is None else days)
        ]
        df = self._read_folders(
            [path for segments in partitions for path, _ in segments]
        )
        return (
            self._merge(df) if any(len(segments) > 1 for segments in partitions) else df
        )

    def _merge(self, df: DataFrame) -> DataFrame:
        return df

    def _day(self) -> Column:
        date_cols = [utc_date(self._dated_by).cast("string")] if self._dated_by else []
        return F.coalesce(*date_cols, F.lit(NULL_DATE_PARTITION))

    def _batch_folder(self, batch_id: int) -> str:
        return f"{self._folder}/batch-{batch_id:010d}"

    def _batch_count(self) -> int:
        """Binary search for the first missing batch id; all earlier batches are committed."""

        def is_missing(batch_id: int) -> bool:
            return (
                get_latest_snapshot(self._spark, self._batch_folder(batch_id)) is None
            )

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(upper_bound), True, key=is_missing)

    def _contents(self, batch_count: int) -> Manifest:
        if batch_count == 0:
            return {}
        snapshot = get_latest_snapshot(self._spark, self._batch_folder(batch_count - 1))
        return json.loads(files.read_bytes(self._spark, f"{snapshot}/{MANIFEST_FILE}"))

    def _read_folders(self, paths: Sequence[str]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(
            *(self._folder + p for p in paths)
        )


class UpsertTable(AppendTable):
    """A table with one row per key. ``merge_func`` reduces rows by key and must be associative."""

    def __init__(
        self,
        spark: SparkSession,
        table_path: str,
        schema: str,
        merge_func: Callable[[DataFrame], DataFrame],
        dated_by: str | None = None,
    ):
        super().__init__(spark, table_path, schema, dated_by)
        self._merge = merge_func


def merge_by(
    key_cols: Sequence[str], agg_func: Callable[[str], Column]
) -> Callable[[DataFrame], DataFrame]:
    """Return a merge function that groups by ``key_cols`` and applies ``agg_func`` to the rest."""

    def merge(df: DataFrame) -> DataFrame:
        value_cols = [name for name in df.columns if name not in key_cols]
        return df.groupBy(*key_cols).agg(
            *(agg_func(name).alias(name) for name in value_cols)
        )

    return merge
