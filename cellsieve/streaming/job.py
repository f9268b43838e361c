"""Base class that handles the output directory, checkpoint and triggers of a streaming job."""

from abc import ABC, abstractmethod
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


class StreamJob(ABC):
    """Maintains tables in ``output_dir`` and resumes from the checkpoint there on restart."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark, self.folder = spark, output_dir

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process and write one micro-batch. The last batch may be replayed after a restart."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""

    def start(self, stream_df: DataFrame, **trigger_options: Any) -> StreamingQuery:
        """Start the query with the given trigger options, such as ``processingTime="1 minute"``."""
        return (
            stream_df.writeStream.foreachBatch(self.process)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger_options)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(stream_df, availableNow=True).awaitTermination()
        return self.read()
