"""Per-purchase model features and targets, and the row filters for training and scoring."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.functions import measures
from tillmark.functions.purchase import (
    has_churn_label,
    high_returns,
    revenue_per_purchase,
)
from tillmark.operators.customers import aggregate_by_customer, with_customer_measures
from tillmark.operators.joins import skew_safe_left_join, matching
from tillmark.session import materialise

# Standardised numeric features and their display names, in feature vector order.
NUMERIC_INPUTS = {
    "customer_age": "Customer Age",
    "total_purchase_amount": "Total Purchase Amount",
    "returns": "Returns",
    "revenue_per_purchase": "Revenue per Purchase",
    "purchase_frequency": "Purchase Frequency",
    "days_since_last_purchase": "Days Since Last Purchase",
}
INPUT_COLUMNS = (
    "customer_age",
    "gender",
    "total_purchase_amount",
    "returns",
    "revenue_per_purchase",
    "high_returns",
    "purchase_frequency",
    "days_since_last_purchase",
    "category_counts",
)
TARGET_COLUMNS = ("churn", "customer_lifetime_value")


def profile_measures(categories: Sequence[str], as_of: datetime) -> list[Column]:
    """Return the aggregate expressions for customer-level features."""
    return [
        measures.purchase_frequency(),
        measures.days_since_last_purchase(as_of),
        measures.category_counts(categories),
    ]


def with_purchase_inputs(purchases: DataFrame) -> DataFrame:
    """Add the features derived from each purchase row alone."""
    return purchases.select("*", revenue_per_purchase(), high_returns())


def purchase_features(
    purchases: DataFrame, as_of: datetime, categories: Sequence[str] = ()
) -> DataFrame:
    """Return IDs, features, targets and quantity for each cleaned purchase, using one aggregation and one join.

    `category_counts` follows the order of `categories`. An existing lifetime value column is preserved.
    """
    aggregates = profile_measures(categories, as_of)
    if "customer_lifetime_value" not in purchases.columns:
        aggregates.append(measures.lifetime_value())
    features = with_purchase_inputs(with_customer_measures(purchases, *aggregates))
    return features.select(
        "row_id", "customer_id", *INPUT_COLUMNS, *TARGET_COLUMNS, "quantity"
    )


def new_purchase_features(
    history: DataFrame, batch: DataFrame, as_of: datetime, categories: Sequence[str]
) -> DataFrame:
    """Return IDs, features and quantity for a batch of new purchases.

    Customer-level features cover both `history` and `batch`. Only the history of the batch's customers is shuffled.
    """
    batch = materialise(batch)
    customer_purchases = matching(history, batch, "customer_id").unionByName(batch)
    profiles = aggregate_by_customer(
        customer_purchases, measures.row_count(), *profile_measures(categories, as_of)
    )
    features = with_purchase_inputs(
        skew_safe_left_join(
            batch, profiles, "customer_id", weight="row_count", spread_by="row_id"
        )
    )
    return features.select("row_id", "customer_id", *INPUT_COLUMNS, "quantity")


def _invalid_input_conditions() -> dict[str, Column]:
    return {
        "no_customer": F.isnull("customer_id"),
        "no_age": F.isnull("customer_age"),
        "no_amount": F.isnull("total_purchase_amount"),
        "bad_quantity": F.zeroifnull("quantity") == 0,
        "no_valid_date": F.isnotnull("customer_id")
        & F.isnull("days_since_last_purchase"),
    }


def has_inputs() -> Column:
    """Return a predicate for rows that have all the numeric features required for scoring."""
    return ~reduce(or_, _invalid_input_conditions().values())


def usable_for_churn() -> Column:
    """Return a predicate for rows that can be used to train the churn model."""
    return has_inputs() & has_churn_label()


def _clv_too_low() -> Column:
    return F.zeroifnull("customer_lifetime_value") <= -1


def usable_for_log_clv() -> Column:
    """Whether the log-scale lifetime value model can train on a feature row."""
    return has_inputs() & ~_clv_too_low()


def find_unusable_rows(features: DataFrame) -> DataFrame:
    """Return the purchases that at least one model cannot train on, with all applicable reasons."""
    exclusions = _invalid_input_conditions() | {
        "bad_churn": ~has_churn_label(),
        "clv_too_low": _clv_too_low(),
    }
    reasons = F.array_compact(
        F.array(
            *(F.when(condition, reason) for reason, condition in exclusions.items())
        )
    )
    return features.where(reduce(or_, exclusions.values())).select(
        "row_id",
        "customer_id",
        reasons.alias("reasons"),
        usable_for_churn().alias("usable_for_churn"),
        usable_for_log_clv().alias("usable_for_clv"),
    )
