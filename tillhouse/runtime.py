"""Utilities for shared scratch storage, reliable lineage truncation and concurrent Spark actions."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tillhouse.sources.filesystem import FileSystem

MAX_CONCURRENT_ACTIONS = 10

# Paths registered by `scratch_folder` for cleanup by the innermost `discarding_intermediates` context.
_intermediate_paths: ContextVar[list[tuple[FileSystem, str]]] = ContextVar(
    "intermediates"
)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`.

    Only a local session may go without one. It gets a folder that is removed when this process ends.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None and sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root or _process_temp_folder())
    return (root or sc.getCheckpointDir()).rstrip("/")


def _process_temp_folder() -> str:
    folder = tempfile.mkdtemp(prefix="tillhouse-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    folder = f"{checkpoint_root(spark)}/{prefix}-{uuid.uuid4().hex}"
    _intermediate_paths.get([]).append((FileSystem(spark, folder), folder))
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to the shared checkpoint directory and read it back, so the result survives executor loss.

    Unlike `checkpoint()`, Parquet supports column pruning in downstream steps and gives Spark accurate
    size statistics for join planning.
    """
    spark = df.sparkSession
    folder = scratch_folder(spark, "intermediate")
    df.write.option("parquet.enable.dictionary", "false").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `df` and return it with a dict of its row count (`rows`) and the given aggregate metrics."""
    # An Observation would avoid this extra scan, but breaks MLlib random forest serialization in a Spark 4.1 session.
    materialized = materialize(df)
    agg_exprs = [
        expr.alias(name) for name, expr in {"rows": F.count("*"), **metrics}.items()
    ]
    return materialized, materialized.agg(*agg_exprs).collect()[0].asDict()


@contextmanager
def discarding_intermediates() -> Iterator[None]:
    """Delete this context's scratch directories on exit. Use only when all results are persisted elsewhere."""
    scratch_paths = []
    token = _intermediate_paths.set(scratch_paths)
    try:
        yield
    finally:
        _intermediate_paths.reset(token)
        for fs, folder in scratch_paths:
            fs.remove_folder(folder)


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], Any]],
    max_workers: int = MAX_CONCURRENT_ACTIONS,
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    thread_targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [pool.submit(copy_context().run, action) for action in thread_targets]
        return [future.result() for future in futures]


def literal_dataframe(
    spark: SparkSession, schema: str, rows: Sequence[tuple] = ()
) -> DataFrame:
    """Build a small DataFrame from literals. Unlike `createDataFrame`, reading it starts no Python workers."""
    row_array = F.array(*[F.struct(*map(F.lit, row)) for row in rows])
    typed_array = row_array.cast(ArrayType(StructType.fromDDL(schema)))
    return (
        spark.range(0, 1, numPartitions=1)
        .select(F.inline(typed_array))
        .limit(len(rows))
    )
