"""Shared streaming logic for reading a landing directory and applying each micro-batch to a store."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.sources.store import ConcurrentWriteError, Store
from tillhouse.sources.tables import Table

ATTEMPTS_PER_BATCH = 5


@dataclass(frozen=True)
class StreamConfig:
    """A streaming job's Parquet source, target store and checkpoint location (`progress`).

    With a trigger `interval` such as "5 minutes", the job runs until stopped. Otherwise it processes the
    available data and exits. Restarting with the same `progress` resumes from the checkpoint.
    """

    source: str
    store: str
    progress: str
    interval: str | None = None
    max_files_per_batch: int | None = None

    def read(self, spark: SparkSession, table: Table) -> DataFrame:
        """Read the source files as a streaming DataFrame with the table's schema."""
        reader = spark.readStream.schema(table.schema)
        if self.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        return reader.parquet(self.source)

    def start(
        self,
        stream_df: DataFrame,
        batch_handler: Callable[[Store, DataFrame], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls `batch_handler` with the store and each micro-batch.

        Batches can be redelivered, so the handler must be idempotent. Multiple streams may share a
        store: on a commit conflict, the batch is retried against the latest version.
        """

        def apply_batch(batch_df: DataFrame, _: int) -> None:
            for attempts_left in reversed(range(ATTEMPTS_PER_BATCH)):
                try:
                    return batch_handler(
                        Store(batch_df.sparkSession, self.store), batch_df
                    )
                except ConcurrentWriteError:
                    if not attempts_left:
                        raise

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.outputMode(output_mode)
            .option("checkpointLocation", self.progress)
            .trigger(**trigger)
            .foreachBatch(apply_batch)
            .start()
        )
