"""Win-back alerts for churned customers who make a new paid purchase."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillmark.functions import measures
from tillmark.functions.dates import whole_days_between
from tillmark.functions.purchase import is_conversion
from tillmark.operators.cleaning import clean_purchases
from tillmark.operators.customers import aggregate_by_customer
from tillmark.operators.joins import skew_safe_left_join
from tillmark.session import materialise
from tillmark.sources.growing import AppendTable, KeyedTable
from tillmark.streaming.feed import Feed, foreach_batch_writer


def get_churned_customers(purchases: DataFrame) -> DataFrame:
    """The customers whose last booked churn label is 1, with their lifetime value and last purchase."""
    past_clv = measures.lifetime_value().alias("past_clv")
    customers = aggregate_by_customer(
        purchases, measures.last_churn_label(), past_clv, measures.last_purchase_date()
    )
    return customers.where("churn = 1").drop("churn")


class WinBackAlerts:
    """Appends one alert for each new paid purchase by a customer marked as churned in the raw `history`."""

    def __init__(self, feed: Feed, history: DataFrame, folder: str):
        self.feed = feed
        self.history = history
        self.folder = folder
        self.churned = KeyedTable(feed.spark, f"{folder}/churned", "customer_id")
        self.history_ids = KeyedTable(feed.spark, f"{folder}/history_ids", "row_id")
        self.alerts = AppendTable(feed.spark, f"{folder}/alerts")

    def start(self) -> StreamingQuery:
        """Start or resume the job."""
        self.churned.create(get_churned_customers(clean_purchases(self.history)))
        self.history_ids.create(self.history.select("row_id"))
        purchases = self.feed.purchases().select(
            "row_id", "customer_id", "sent_at", "total_purchase_amount"
        )
        return self.feed.start(
            foreach_batch_writer(purchases.where(is_conversion()), self._alert),
            self.folder,
        )

    def _alert(self, batch_df: DataFrame, batch_id: int) -> None:
        churned_df = self.churned.matching(batch_df)
        winback_df = skew_safe_left_join(
            batch_df, churned_df, "customer_id", spread_by="row_id"
        ).where(F.isnotnull("past_clv"))
        days_away = whole_days_between(
            F.col("last_purchase_date"), F.col("sent_at")
        ).alias("days_away")
        alerts_df = winback_df.select(*batch_df.columns, "past_clv", days_away)
        self.alerts.append(self.history_ids.unseen(materialise(alerts_df)), batch_id)

    def read(self) -> DataFrame:
        """Return all alerts written so far."""
        return self.alerts.read()
