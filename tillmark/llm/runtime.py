"""Shared Spark utilities for the corpus operators: Arrow batch processing, row keys and size-aware joins."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import pairwise
from pathlib import Path
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillmark.session import scratch_folder, store
from tillmark.sources.files import write_bytes

# Approximate bytes of text per kernel call, so that its arrays fit in the CPU cache regardless of Spark's batch size.
CHUNK_BYTES = 1 << 19

# Maximum number of fixed-width keys, hashes or spans to broadcast, which amounts to tens of megabytes.
MAX_BROADCAST_ENTRIES = 500_000

_SUMMARY_ROWS_PER_FILE = 250_000

_ship_library_lock = Lock()


@lru_cache(maxsize=1)
def _ship_library(context: SparkContext) -> None:
    """Ship the library's source to the executors once per application, so they do not need it installed."""
    package_dir = Path(__file__).resolve().parents[1]
    if not package_dir.is_dir():
        return  # Imported from an archive that `--py-files` has already distributed.
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    spark = SparkSession.active()
    path = f"{scratch_folder(spark, package_dir.name)}.zip"
    write_bytes(spark, path, buffer.getvalue())
    context.addPyFile(path)


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str | StructType,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields each batch as a plain list of columns, in `schema` order."""
    with _ship_library_lock:
        _ship_library(rows.sparkSession.sparkContext)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return rows.mapInArrow(process_partition, spark_schema)


def text_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[tuple[pa.Array, pa.RecordBatch]]:
    """Yield (texts, other columns) in chunks of about `CHUNK_BYTES`. Texts are never split, and nulls become empty."""
    for batch in batches:
        texts = batch[column]
        other_columns = batch.drop_columns([column])
        # Add 64 bytes of overhead per row, which also caps the number of rows in a chunk.
        chunk_ids = (
            np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy() + np.int64(64))
            // CHUNK_BYTES
        )
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(texts)]
        ):
            yield texts[start:end].fill_null(""), other_columns[start:end]


def map_texts(
    rows: DataFrame,
    kernel: Callable[[pa.Array], Sequence],
    schema: str,
    column: str = "text",
) -> DataFrame:
    """Replace the text column with the columns in `schema`, computed by applying `kernel` to each chunk of texts."""
    passthrough_fields = [
        field for field in rows.schema.toNullable() if field.name != column
    ]

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for texts, other_columns in text_chunks(batches, column):
            yield [*other_columns.columns, *kernel(texts)]

    return map_batches(
        rows,
        apply_kernel,
        StructType([*passthrough_fields, *StructType.fromDDL(schema)]),
    )


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text`, so other input columns cannot collide with an operator's own columns."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def row_key() -> Column:
    """Build a key from a document's id and text hash. Only duplicate rows share one, even with null or reused ids."""
    digest = F.xxhash64(F.col("text").cast("string"))
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), digest.alias("digest")
    )


def materialize_aggregate(
    rows: DataFrame, purpose: str, n_source_rows: int
) -> DataFrame:
    """Materialize a narrow aggregate of about `n_source_rows` rows, coalesced to a file count that suits its size.

    Writing one file per shuffle partition would add small-file overhead to every iteration, even when few rows remain.
    """
    n_files = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        n_source_rows // _SUMMARY_ROWS_PER_FILE,
    )
    return store(rows.coalesce(n_files), purpose)


def broadcast_if_small(table: DataFrame, entries: int) -> DataFrame:
    """Add a broadcast hint to a materialized table if it has at most `MAX_BROADCAST_ENTRIES` fixed-width entries.

    Larger tables use a shuffle join. They must be read directly from storage, not from an aggregation, because
    adaptive query execution only splits skewed partitions in that case.
    """
    return F.broadcast(table) if entries <= MAX_BROADCAST_ENTRIES else table


def filter_by_keys(docs: DataFrame, keyed: DataFrame, how: str) -> DataFrame:
    """Semi-join or anti-join `docs` against a materialized table's `row_key` column, preserving the input schema."""
    keys = broadcast_if_small(keyed.select("row_key"), keyed.count()).alias("listed")
    return docs.join(keys, row_key() == F.col("listed.row_key"), how)
