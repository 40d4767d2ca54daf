"""Replay historical data through a streaming job to backfill its tables and state before live data arrives."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.sources.filesystem import FileSystem
from tillhouse.streaming.feeds import StreamConfig

StreamJob = Callable[[SparkSession, StreamConfig], StreamingQuery]


class Replay:
    """Stages historical data as `deliveries` batches in an unused `staging_dir` to limit micro-batch size.

    Rows are range-partitioned by the numeric column `order_by` if given, and assigned randomly otherwise.
    """

    def __init__(
        self,
        history: DataFrame,
        staging_dir: str,
        deliveries: int,
        order_by: str | None = None,
    ):
        self._spark = history.sparkSession
        self._files = FileSystem(self._spark, staging_dir)
        self._waiting = f"{staging_dir}/waiting"
        self._landed = f"{staging_dir}/landed"
        if order_by is None:
            batch_id = F.floor(F.rand(seed=0) * deliveries)
        else:
            boundaries = history.approxQuantile(
                order_by, [n / deliveries for n in range(1, deliveries)], 0.01
            )
            batch_id = sum(
                ((F.col(order_by) > boundary).cast("int") for boundary in boundaries),
                F.lit(0),
            )
        history.withColumn("delivery", batch_id).write.partitionBy("delivery").parquet(
            self._waiting
        )
        self._files.make_folder(self._landed)
        self._pending = [
            n
            for n in range(deliveries)
            if self._files.exists(f"{self._waiting}/delivery={n}")
        ]

    def run(
        self,
        job: StreamJob,
        store_path: str,
        checkpoint_path: str,
        deliveries: int | None = None,
    ) -> None:
        """Start `job`, process the next `deliveries` batches (default: all remaining) one at a time, and stop it."""
        batch_ids = self._pending[:deliveries]
        if not batch_ids:
            return
        query = job(
            self._spark,
            StreamConfig(
                f"{self._landed}/*", store_path, checkpoint_path, interval="0 seconds"
            ),
        )
        try:
            for batch_id in batch_ids:
                self._files.rename(
                    f"{self._waiting}/delivery={batch_id}", f"{self._landed}/{batch_id}"
                )
                self._pending.remove(batch_id)
                query.processAllAvailable()
        finally:
            query.stop()
