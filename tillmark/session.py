"""Spark session setup, shared scratch storage, and helpers for safely moving small data to and from the driver."""

import atexit
import logging
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_log = logging.getLogger(__name__)

_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs run many similar plans. These two settings let Spark compile the generated code once and cache it.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Deduplication retains the feed's row IDs indefinitely, so streaming state must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def get_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the library defaults. Set master and resources via `spark-submit` or `settings`."""
    return (
        SparkSession.builder.appName("tillmark")
        .config(map=_SESSION_SETTINGS | (settings or {}))
        .getOrCreate()
    )


def shared_folder(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names. Only a local session may fall back on a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tillmark-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    scratch_dir = f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    _log.info("storing %s in %s", prefix, scratch_dir)
    return scratch_dir


def materialise(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage so that the result survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def store(df: DataFrame, prefix: str) -> DataFrame:
    """Materialise `df` as Parquet. Unlike `materialise`, this gives later reads column pruning and size statistics."""
    spark = df.sparkSession
    scratch_dir = scratch_folder(spark, prefix)
    df.write.parquet(scratch_dir)
    return spark.read.schema(df.schema).parquet(scratch_dir)


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect `df` to the driver, raising `ValueError` rather than truncating if it has more than `limit` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"more than {limit} {description}")
    return rows


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame of statistics or settings, using Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], max_workers: int | None = None
) -> list:
    """Run independent Spark actions in a thread pool to reduce executor idle time."""
    with ThreadPoolExecutor(max_workers or len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
