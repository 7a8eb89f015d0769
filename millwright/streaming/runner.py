"""File stream sources for the standard tables, and the base class for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from millwright.schemas import TABLE_SCHEMAS
from millwright.sources.batches import BatchTable
from millwright.workspace import scratch


def read_stream(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files of a standard table as they arrive at ``path``."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name])
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(path)


@dataclass(frozen=True)
class StreamingJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint in ``folder``.

    On restart, Spark replays the incomplete micro-batch with the same batch ID. Each table commits a batch
    ID only once, so no rows are lost or duplicated.
    """

    spark: SparkSession
    folder: str

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    @scratch()
    def run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch, then clean up its intermediate results."""
        self.process(batch_df, batch_id)

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``. Without one, process only available data."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.foreachBatch(self.run_batch).trigger(**trigger)
        return writer.option("checkpointLocation", f"{self.folder}/checkpoint").start()

    def table(
        self,
        name: str,
        schema: str | None,
        key: Sequence[str] = (),
        time: str | None = None,
    ) -> BatchTable:
        return BatchTable(self.spark, f"{self.folder}/{name}", schema, key, time)
