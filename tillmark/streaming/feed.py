"""Streaming source for the purchase feed, and helpers shared by all streaming jobs."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillmark.operators.cleaning import clean_purchases
from tillmark.schema import RAW_COLUMNS, schema_ddl
from tillmark.session import materialise
from tillmark.sources import files

FEED_SCHEMA = f"row_id bigint, sent_at timestamp_ntz, {schema_ddl(RAW_COLUMNS)}"


@dataclass(frozen=True)
class Feed:
    """A streaming source of raw purchases that arrive as Parquet files at `path`.

    With a trigger `interval`, such as "1 minute", a job keeps running. Otherwise it processes available data and stops.
    """

    spark: SparkSession
    path: str
    interval: str | None = None
    files_per_batch: int | None = None

    def purchases(self) -> DataFrame:
        """Return the stream of cleaned purchases, deduplicated by `row_id`.

        No watermark is set: a row may arrive months late or be redelivered at any time, and must count exactly once.
        """
        reader = self.spark.readStream.schema(FEED_SCHEMA)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        path = self.path
        if files.is_file(self.spark, path):
            # The file stream source requires a directory or glob, so express a single file as a glob.
            parent_dir, _, filename = path.rpartition("/")
            path = f"{files.escape_glob(parent_dir or '.')}/{{{files.escape_glob(filename)}}}"
        return clean_purchases(reader.parquet(path)).dropDuplicates(["row_id"])

    def start(self, writer: DataStreamWriter, job_dir: str) -> StreamingQuery:
        """Start a streaming query, checkpointing under `job_dir` so that it can resume after a restart."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", f"{job_dir}/progress")
            .trigger(**trigger)
            .start()
        )


class FeedJob(Protocol):
    """A streaming job that reads the feed and writes an output table."""

    def start(self) -> StreamingQuery:
        """Start or resume the job."""

    def read(self) -> DataFrame:
        """Return the job's current output."""


def foreach_batch_writer(
    stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a writer that calls `process_batch` with each micro-batch and its ID, which is stable across replays.

    Each batch is materialised exactly once first, as streaming state is only committed when a batch is fully consumed.
    """
    return stream_df.writeStream.foreachBatch(
        lambda batch_df, batch_id: process_batch(materialise(batch_df), batch_id)
    )
