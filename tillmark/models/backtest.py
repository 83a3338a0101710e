"""Point-in-time backtesting of customer lapse predictions, using only the data available at each cutoff."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial, reduce

import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.functions.dates import timestamp_literal
from tillmark.functions.purchase import net_amount
from tillmark.models.boosting import BoostingParams, repartition_for_training
from tillmark.models.forecast import FORECAST_BOOSTING
from tillmark.operators.curves import area_under_roc, confusion_by_threshold
from tillmark.operators.customers import collect_categories, aggregate_by_customer
from tillmark.operators.features import profile_measures
from tillmark.session import run_concurrently, materialise, store
from tillmark.settings import SEED

LAPSE_MONTHS = 6


def _filter_purchases_before(purchases: DataFrame, cutoff: datetime) -> DataFrame:
    return purchases.where(F.col("purchase_date") < timestamp_literal(cutoff))


def _build_customer_snapshot(
    purchases: DataFrame, cutoff: datetime, end: datetime, categories: Sequence[str]
) -> DataFrame:
    """Build each existing customer's `inputs` as of `cutoff` and their `lapsed` label for the period up to `end`."""
    is_past = F.col("purchase_date") < timestamp_literal(cutoff)
    history_columns = {
        "purchase_date": F.col("purchase_date"),
        "product_category": F.col("product_category"),
        "net": net_amount(),
    }
    masked_purchases = _filter_purchases_before(purchases, end).select(
        "customer_id",
        *(
            F.when(is_past, column).alias(name)
            for name, column in history_columns.items()
        ),
    )
    customers = aggregate_by_customer(
        masked_purchases,
        *profile_measures(categories, cutoff),
        F.round(F.sum("net"), 2).alias("revenue"),
        F.bool_and(F.isnotnull("purchase_date")).cast("bigint").alias("lapsed"),
    )
    category_counts = [
        F.zeroifnull(F.col("category_counts")[index])
        for index in range(len(categories))
    ]
    return customers.where(F.col("purchase_frequency") > 0).select(
        F.lit(cutoff.date()).alias("cutoff_date"),
        "customer_id",
        F.col("purchase_frequency").alias("prior_purchases"),
        "days_since_last_purchase",
        "lapsed",
        F.array(
            "purchase_frequency",
            "days_since_last_purchase",
            "revenue",
            *category_counts,
        ).alias("inputs"),
    )


def _predict_at_cutoff(
    purchases: DataFrame,
    cutoff: datetime,
    months: int,
    boosting: BoostingParams,
    seed: int,
) -> DataFrame:
    horizon = pd.DateOffset(months=months)
    categories = collect_categories(
        _filter_purchases_before(purchases, cutoff - horizon)
    )
    train_snapshot = store(
        _build_customer_snapshot(purchases, cutoff - horizon, cutoff, categories),
        "backtest-examples",
    )
    test_snapshot = _build_customer_snapshot(
        purchases, cutoff, cutoff + horizon, categories
    )
    num_cells = train_snapshot.agg(F.sum(F.size("inputs"))).first()[0]
    if not num_cells:
        return test_snapshot.drop("inputs").withColumn("lapse_probability", F.lit(0.5))

    features = array_to_vector(F.col("inputs")).alias("features")
    train_df = train_snapshot.select(
        F.col("customer_id").alias("row_id"), features, F.col("lapsed").alias("label")
    )
    model = GBTClassifier(**boosting.parameters(seed)).fit(
        materialise(repartition_for_training(train_df, num_cells))
    )
    probability = vector_to_array(F.col("probability"))[1].alias("lapse_probability")
    return model.transform(test_snapshot.select("*", features)).select(
        *test_snapshot.drop("inputs").columns, probability
    )


def backtest_lapses(
    purchases: DataFrame,
    cutoffs: Sequence[datetime],
    months: int = LAPSE_MONTHS,
    boosting: BoostingParams = FORECAST_BOOSTING,
    seed: int = SEED,
) -> DataFrame:
    """Return the lapse label (no purchase in the next `months`) and probability per cutoff and existing customer.

    Each cutoff's model is trained on a snapshot from `months` earlier, the latest with fully observed labels.
    Features are frequency, recency, net revenue and category counts. Without training data, the probability is 0.5.
    """
    jobs = [
        partial(_predict_at_cutoff, purchases, cutoff, months, boosting, seed)
        for cutoff in cutoffs
    ]
    return reduce(
        DataFrame.unionByName, run_concurrently(purchases.sparkSession, *jobs)
    )


def backtest_report(predictions: DataFrame) -> DataFrame:
    """Compute the customer count, lapse rate and ROC AUC per cutoff from the output of `backtest_lapses`."""
    confusion_counts = confusion_by_threshold(
        predictions, "lapsed", "lapse_probability", by=["cutoff_date"]
    )
    num_customers = F.sum("positives") + F.sum("negatives")
    return confusion_counts.groupBy("cutoff_date").agg(
        num_customers.alias("customers"),
        (F.sum("positives") / num_customers).alias("lapse_rate"),
        area_under_roc(),
    )
