"""Streaming ingestion of cleaned purchases into a Parquet table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillmark.operators.cleaning import unreadable_dates
from tillmark.streaming.feed import Feed


class CleanIngest:
    """Appends each cleaned purchase to a Parquet table exactly once, using Spark's transactional file sink."""

    def __init__(self, feed: Feed, folder: str, late_after_hours: int = 24):
        self.feed = feed
        self.folder = folder
        delay = F.col("sent_at") - F.col("purchase_date")
        is_late = F.coalesce(
            delay > F.make_dt_interval(hours=F.lit(late_after_hours)), F.lit(False)
        )
        self.stream = feed.purchases().withColumn("is_late", is_late)

    def start(self) -> StreamingQuery:
        """Start or resume the streaming query."""
        writer = self.stream.writeStream.format("parquet").option(
            "path", f"{self.folder}/purchases"
        )
        return self.feed.start(writer, self.folder)

    def read(self) -> DataFrame:
        """Return the ingested purchases. `is_late` flags rows sent more than `late_after_hours` after the purchase."""
        return self._stored().drop("unreadable_date")

    def unreadable_dates(self) -> DataFrame:
        """Return the ingested purchases whose date could not be parsed, with the raw date string."""
        return unreadable_dates(self._stored(), "row_id")

    def _stored(self) -> DataFrame:
        return self.feed.spark.read.schema(self.stream.schema).parquet(
            f"{self.folder}/purchases"
        )
