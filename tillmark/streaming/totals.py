"""Figures that the feed keeps current: lifetime value per customer, and the headline figures per day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillmark.functions import measures
from tillmark.operators.customers import aggregate_by_customer
from tillmark.operators.kpis import daily_kpis
from tillmark.sources.growing import KeyedTable
from tillmark.streaming.feed import Feed, foreach_batch_writer


def _aggregate_customer_totals(purchases: DataFrame, count_column: str) -> DataFrame:
    counts = [
        F.count_if(F.lit(name == count_column)).alias(name)
        for name in ("history_rows", "feed_rows")
    ]
    return aggregate_by_customer(
        purchases, *counts, measures.total_purchase(), measures.total_returns()
    )


class CustomerValues:
    """Maintains per-customer totals, seeded from `history`. Each micro-batch upserts only the customers it contains."""

    def __init__(self, feed: Feed, history: DataFrame, folder: str):
        self.feed = feed
        self.history = history
        self.folder = folder
        self.table = KeyedTable(feed.spark, f"{folder}/customers", "customer_id")
        self.history_ids = KeyedTable(feed.spark, f"{folder}/history_ids", "row_id")

    def start(self) -> StreamingQuery:
        """Start or resume the streaming query."""
        self.table.create(_aggregate_customer_totals(self.history, "history_rows"))
        self.history_ids.create(self.history.select("row_id"))
        amounts = self.feed.purchases().select(
            "row_id", "customer_id", "total_purchase_amount", "returns"
        )
        return self.feed.start(foreach_batch_writer(amounts, self._add), self.folder)

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_totals = _aggregate_customer_totals(
            self.history_ids.unseen(batch_df), "feed_rows"
        )
        combined = self.table.matching(batch_df).unionByName(batch_totals)
        self.table.upsert(
            aggregate_by_customer(
                combined, *(F.sum(name).alias(name) for name in combined.columns[1:])
            ),
            batch_id + 1,
        )

    def read(self) -> DataFrame:
        """Each customer's counted rows, totals and lifetime value so far."""
        net_revenue = F.col("total_purchase") - F.col("total_returns")
        return self.table.read().select(
            "*", measures.lifetime_value_from_revenue(net_revenue)
        )


class DailyKpis:
    """Maintains KPIs per purchase day, including late-arriving rows. Each micro-batch upserts only the changed days."""

    def __init__(self, feed: Feed, folder: str):
        self.feed = feed
        self.folder = folder
        self.table = KeyedTable(feed.spark, f"{folder}/days", "purchase_day")

    def start(self) -> StreamingQuery:
        """Start or resume the streaming query."""
        writer = foreach_batch_writer(
            daily_kpis(self.feed.purchases()), self.table.upsert
        ).outputMode("update")
        return self.feed.start(writer, self.folder)

    def read(self) -> DataFrame:
        """Return the current KPIs for each purchase day."""
        return self.table.read()
