"""Per-customer revenue forecasting based only on purchase history."""

from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.functions.dates import timestamp_literal
from tillmark.functions.purchase import net_amount
from tillmark.models.boosting import BoostingParams, repartition_for_training
from tillmark.operators.customers import collect_categories, aggregate_by_customer
from tillmark.operators.features import profile_measures
from tillmark.operators.sampling import holdout_condition
from tillmark.session import materialise
from tillmark.settings import SEED

# A customer's next-year revenue is mostly noise, so use a few shallow trees to avoid overfitting.
FORECAST_BOOSTING = BoostingParams(n_estimators=20, max_depth=3)


def forecast_revenue(
    purchases: DataFrame,
    start: datetime,
    end: datetime,
    boosting: BoostingParams = FORECAST_BOOSTING,
    seed: int = SEED,
) -> DataFrame:
    """Return net revenue in [`start`, `end`) per customer who bought before `start`, with holdout set predictions.

    The model is trained on a signed log (asinh) of revenue so that a few trade accounts do not dominate the fit.
    """
    is_past = F.col("purchase_date") < timestamp_literal(start)
    masked_purchases = purchases.where(
        F.col("purchase_date") < timestamp_literal(end)
    ).select(
        "customer_id",
        *(
            F.when(is_past, F.col(name)).alias(name)
            for name in ("purchase_date", "product_category")
        ),
        F.when(is_past, net_amount()).otherwise(0.0).alias("past_revenue"),
        F.when(~is_past, net_amount()).otherwise(0.0).alias("actual_revenue"),
    )
    categories = collect_categories(masked_purchases)
    revenue_aggs = [
        F.sum(name).alias(name) for name in ("past_revenue", "actual_revenue")
    ]
    customers = aggregate_by_customer(
        masked_purchases, *revenue_aggs, *profile_measures(categories, start)
    )
    customers = materialise(customers.where(F.col("purchase_frequency") > 0))

    category_counts = [
        F.zeroifnull(F.col("category_counts")[index])
        for index in range(len(categories))
    ]
    feature_cols = [
        "purchase_frequency",
        "days_since_last_purchase",
        "past_revenue",
        *category_counts,
    ]
    labelled_df = customers.withColumns(
        {
            "is_test": holdout_condition(customers, "customer_id", seed=seed),
            "row_id": F.col("customer_id"),
            "features": array_to_vector(F.array(*feature_cols)),
            "label": F.asinh("actual_revenue"),
        }
    )
    train_df = labelled_df.where("not is_test").select("row_id", "features", "label")
    train_df = materialise(
        repartition_for_training(train_df, train_df.count() * len(feature_cols))
    )
    model = GBTRegressor(**boosting.parameters(seed)).fit(train_df)
    predicted_revenue = F.when(F.col("is_test"), F.sinh("prediction")).alias(
        "predicted_revenue"
    )
    return model.transform(labelled_df).select(
        "customer_id", "past_revenue", "actual_revenue", "is_test", predicted_revenue
    )
