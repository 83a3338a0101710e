"""Streaming churn scoring for incoming purchases."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillmark.models.predictor import Predictor
from tillmark.operators.cleaning import clean_purchases
from tillmark.operators.customers import aggregate_by_customer
from tillmark.operators.features import (
    has_inputs,
    profile_measures,
    with_purchase_inputs,
)
from tillmark.operators.joins import skew_safe_left_join
from tillmark.session import materialise
from tillmark.sources.growing import AppendTable, KeyedTable
from tillmark.streaming.feed import Feed, foreach_batch_writer


class ChurnScores:
    """Scores each purchase once, using a saved churn model and customer profiles built from the raw `history`."""

    def __init__(
        self,
        feed: Feed,
        history: DataFrame,
        folder: str,
        model_path: str,
        as_of: datetime,
    ):
        self.feed = feed
        self.history = history
        self.folder = folder
        self.as_of = as_of
        self.predictor = Predictor.load(feed.spark, model_path)
        self.profiles = KeyedTable(feed.spark, f"{folder}/profiles", "customer_id")
        self.scores = AppendTable(feed.spark, f"{folder}/scores")

    def start(self) -> StreamingQuery:
        """Start or resume the streaming query. Profiles are rebuilt, as a newer model may use different categories."""
        aggregates = profile_measures(self.predictor.encoding.categories, self.as_of)
        self.profiles.replace(
            aggregate_by_customer(clean_purchases(self.history), *aggregates)
        )
        return self.feed.start(
            foreach_batch_writer(
                with_purchase_inputs(self.feed.purchases()), self._score
            ),
            self.folder,
        )

    def _score(self, batch_df: DataFrame, batch_id: int) -> None:
        profiles = self.profiles.matching(batch_df)
        features = materialise(
            skew_safe_left_join(batch_df, profiles, "customer_id", spread_by="row_id")
        )
        scored = self.predictor.score(features).unionByName(
            features.where(~has_inputs()), allowMissingColumns=True
        )
        status = F.when(has_inputs(), "scored").when(
            F.isnull("days_since_last_purchase"), "no_history"
        )
        scores = scored.select(
            "row_id",
            "customer_id",
            F.col("churn").alias("actual_churn"),
            status.otherwise("incomplete").alias("score_status"),
            "churn_probability",
        )
        self.scores.append(scores, batch_id)

    def read(self) -> DataFrame:
        """Return each processed purchase with its churn probability, or the reason it was not scored."""
        return self.scores.read()
