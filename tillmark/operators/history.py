"""Point-in-time customer aggregates as of just before each purchase."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillmark.functions.dates import epoch_seconds
from tillmark.functions.purchase import net_amount
from tillmark.operators.joins import (
    MAX_HEAVY_KEYS,
    find_heavy_keys,
    skew_safe_left_join,
)
from tillmark.session import collect_at_most, materialise

_SECONDS_PER_DAY = 86_400
_PRIOR_TOTAL_COLUMNS = ("prior_purchases", "prior_revenue", "prior_same_category")


def with_history(purchases: DataFrame) -> DataFrame:
    """For each purchase with a customer and a date, compute totals over that customer's strictly earlier purchases.

    Most customers use a per-customer window. Heavy keys would put too many rows into one task, so they are
    processed by day.
    """
    events = purchases.dropna(subset=["customer_id", "purchase_date"]).select(
        "row_id",
        "customer_id",
        "purchase_date",
        "product_category",
        epoch_seconds(F.col("purchase_date")).alias("second"),
        F.lit(1).alias("purchases"),
        net_amount().alias("revenue"),
    )
    heavy_keys = [
        key
        for (key,) in collect_at_most(
            find_heavy_keys(purchases, "customer_id"), MAX_HEAVY_KEYS, "heavy customers"
        )
    ]
    is_heavy = F.col("customer_id").isin(heavy_keys)

    history = _with_prior_totals(events.where(~is_heavy), ["customer_id"], "second")
    if heavy_keys:
        history = history.unionByName(_with_prior_totals_by_day(events.where(is_heavy)))
    return history.select(
        "row_id",
        "customer_id",
        "purchase_date",
        "product_category",
        "prior_purchases",
        F.round("prior_revenue", 2).alias("prior_net_revenue"),
        F.when(F.isnotnull("product_category"), F.col("prior_same_category")).alias(
            "prior_same_category"
        ),
        F.floor((F.col("second") - F.col("previous_second")) / _SECONDS_PER_DAY).alias(
            "days_since_previous"
        ),
    )


def _with_prior_totals(
    df: DataFrame, group_cols: list[str], time_col: str
) -> DataFrame:
    """Add running totals over the rows in the same group with a strictly lower `time_col`."""

    def prior_window(*partition_cols: str):
        return (
            Window.partitionBy(*partition_cols)
            .orderBy(time_col)
            .rangeBetween(Window.unboundedPreceding, -1)
        )

    return df.withColumns(
        {
            "prior_purchases": F.zeroifnull(
                F.sum("purchases").over(prior_window(*group_cols))
            ),
            "prior_revenue": F.zeroifnull(
                F.sum("revenue").over(prior_window(*group_cols))
            ),
            "previous_second": F.max("second").over(prior_window(*group_cols)),
            "prior_same_category": F.zeroifnull(
                F.sum("purchases").over(prior_window(*group_cols, "product_category"))
            ),
        }
    )


def _with_prior_totals_by_day(events: DataFrame) -> DataFrame:
    """Add prior totals, computed as the totals of earlier days plus those of earlier seconds on the same day.

    Both windows run over pre-aggregated rows, so their size is bounded by the time span regardless of how many
    purchases a customer has.
    """
    aggregates = [
        F.sum("purchases").alias("purchases"),
        F.sum("revenue").alias("revenue"),
    ]
    per_second = events.groupBy("customer_id", "second", "product_category").agg(
        *aggregates
    )
    per_second = per_second.withColumn(
        "day", F.floor(F.col("second") / _SECONDS_PER_DAY)
    )
    per_day = per_second.groupBy("customer_id", "day", "product_category").agg(
        *aggregates, F.max("second").alias("second")
    )

    intraday_totals = _with_prior_totals(
        per_second, ["customer_id", "day"], "second"
    ).alias("today")
    prior_days_totals = _with_prior_totals(per_day, ["customer_id"], "day").alias(
        "before"
    )
    join_conditions = [
        F.col("today.customer_id") == F.col("before.customer_id"),
        F.col("today.day") == F.col("before.day"),
        F.col("today.product_category").eqNullSafe(F.col("before.product_category")),
    ]
    prior_totals = intraday_totals.join(prior_days_totals, join_conditions).select(
        "today.customer_id",
        "today.second",
        "today.product_category",
        *(
            (F.col(f"today.{name}") + F.col(f"before.{name}")).alias(name)
            for name in _PRIOR_TOTAL_COLUMNS
        ),
        F.coalesce("today.previous_second", "before.previous_second").alias(
            "previous_second"
        ),
        F.col("today.purchases").alias("_rows"),
    )
    join_keys = ("customer_id", "second", "product_category")
    return skew_safe_left_join(
        events,
        materialise(prior_totals),
        *join_keys,
        weight="_rows",
        spread_by="row_id",
    ).drop("_rows")
