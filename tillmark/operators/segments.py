"""Customer rankings and segments, with each customer counted once regardless of purchase frequency."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillmark.functions import measures
from tillmark.functions.arrays import array_literal
from tillmark.functions.dates import month_index, month_start
from tillmark.functions.purchase import age_group, has_churn_label, high_returns
from tillmark.operators.customers import aggregate_by_customer, drop_null_customers
from tillmark.operators.kpis import ALL
from tillmark.operators.ordering import (
    quantile,
    with_running_totals,
    with_quantile_bands,
)
from tillmark.session import materialise

_CLV = "customer_lifetime_value"


def _customers_with_clv(purchases: DataFrame) -> DataFrame:
    """Each customer's lifetime value, and the age group and churn of their first booked row."""
    first_age_group = age_group(measures.first_by_row_id("customer_age"))
    return aggregate_by_customer(
        purchases,
        first_age_group,
        measures.first_by_row_id("churn"),
        measures.lifetime_value(),
    )


def age_group_summary(purchases: DataFrame) -> DataFrame:
    """Customers, their total, mean and exact median lifetime value, and their churn rate, per age group."""
    customers = (
        _customers_with_clv(purchases)
        .withColumnRenamed(_CLV, "value")
        .withColumn("count", F.lit(1))
    )
    ranked = with_running_totals(
        customers, ["value", "customer_id"], ["count"], by=["age_group"]
    )
    return ranked.groupBy("age_group").agg(
        F.count("*").alias("customers"),
        F.sum("value").alias("total_clv"),
        F.avg("value").alias("mean_clv"),
        quantile(0.5).alias("median_clv"),
        measures.churn_rate().alias("customer_churn_rate"),
    )


def top_customers(purchases: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` customers by lifetime value for each age group and churn label.

    Spark also applies the rank limit before the shuffle, so a group's task receives only each partition's top rows.
    """
    customers = (
        _customers_with_clv(purchases)
        .where(has_churn_label())
        .withColumn(_CLV, F.round(_CLV, 2))
    )
    rank = F.row_number().over(
        Window.partitionBy("age_group", "churn").orderBy(F.desc(_CLV), "customer_id")
    )
    ranked = customers.select(
        "age_group", "churn", rank.alias("clv_rank"), "customer_id", _CLV
    )
    return ranked.where(F.col("clv_rank") <= top_n)


def value_quantiles(
    purchases: DataFrame,
    percentiles: Sequence[int] = (1, 25, 50, 75, 95, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Quantiles of lifetime value per age group and overall, from a sketch with a rank error of 1 / `accuracy`."""
    quantiles = F.percentile_approx(
        F.round(_CLV, 2), [percentile / 100 for percentile in percentiles], accuracy
    )
    customers = _customers_with_clv(purchases)
    groups = customers.rollup("age_group").agg(
        F.count("*").alias("customers"), quantiles.alias("values")
    )
    return groups.select(
        "*", F.posexplode("values").alias("place", "clv_quantile")
    ).select(
        F.coalesce("age_group", F.lit(ALL)).alias("age_group"),
        array_literal(percentiles, "int")[F.col("place")].alias("percent_point"),
        "customers",
        "clv_quantile",
    )


def value_ranking(purchases: DataFrame) -> DataFrame:
    """Every customer's exact rank and decile by lifetime value, and the share of all value held down to them."""
    customers = aggregate_by_customer(purchases, measures.rounded_lifetime_value())
    # Sum whole cents to avoid floating-point error, so a total of zero is exactly zero.
    customer_cents = customers.withColumns(
        {"customers": F.lit(1), "cents": F.rint(F.col(_CLV) * 100)}
    )
    return with_running_totals(
        customer_cents, [F.desc(_CLV), "customer_id"], ["customers", "cents"]
    ).select(
        "customer_id",
        _CLV,
        F.col("customers_so_far").alias("clv_rank"),
        F.expr("1 + 10 * (customers_so_far - 1) div customers_total")
        .cast("int")
        .alias("decile"),
        F.try_divide("cents_so_far", "cents_total").alias("running_share"),
    )


def rfm_values(purchases: DataFrame, as_of: datetime) -> DataFrame:
    """Recency, frequency and lifetime value of every customer who has a dated purchase."""
    aggregates = (
        measures.days_since_last_purchase(as_of),
        measures.purchase_frequency(),
        measures.lifetime_value(),
    )
    return aggregate_by_customer(purchases, *aggregates).where(
        F.col("purchase_frequency") > 0
    )


def rfm_scores(purchases: DataFrame, as_of: datetime) -> DataFrame:
    """Score recency, frequency and monetary value from 1 (worst) to 5 (best). Ties get the same score."""
    customers = materialise(
        rfm_values(purchases, as_of).withColumn(_CLV, F.round(_CLV, 2))
    )
    rfm_measures = {
        "recency_score": -F.col("days_since_last_purchase"),
        "frequency_score": F.col("purchase_frequency"),
        "monetary_score": F.col(_CLV),
    }
    return with_quantile_bands(customers, rfm_measures, 5)


def category_preferences(purchases: DataFrame) -> DataFrame:
    """Loyalty, returns, lifetime value and churn of the customers who share a favourite category."""
    category_totals = (
        drop_null_customers(purchases)
        .groupBy("customer_id", "product_category")
        .agg(
            F.count("product_category").alias("purchases"),
            F.max(high_returns()).alias("high_returns"),
            F.sum("total_purchase_amount").alias("total_purchase_amount"),
            F.sum("returns").alias("returns"),
            F.min("row_id").alias("row_id"),
            measures.first_by_row_id("churn"),
        )
    )
    favourite_category = F.min(F.struct(-F.col("purchases"), "product_category"))[
        "product_category"
    ]
    customers = aggregate_by_customer(
        category_totals,
        favourite_category.alias("favourite_category"),
        F.try_divide(F.max("purchases"), F.sum("purchases")).alias("favourite_share"),
        F.max("high_returns").alias("high_returns"),
        measures.lifetime_value(),
        measures.first_by_row_id("churn"),
    )
    return (
        customers.dropna(subset="favourite_category")
        .groupBy("favourite_category")
        .agg(
            F.count("*").alias("customers"),
            F.avg("favourite_share").alias("mean_favourite_share"),
            F.count_if("high_returns").alias("high_returns_customers"),
            F.avg(_CLV).alias("mean_clv"),
            measures.churn_rate().alias("customer_churn_rate"),
        )
    )


def buyer_sketches(purchases: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Compute the purchase count and a mergeable HyperLogLog sketch of buyers per category and month.

    At 14 bits a sketch takes at most 16 kB and has a standard error of 0.8%.
    """
    valid_purchases = purchases.dropna(
        subset=["customer_id", "product_category", "purchase_date"]
    )
    return valid_purchases.groupBy(
        "product_category", month_start(F.col("purchase_date")).alias("purchase_month")
    ).agg(
        measures.row_count(),
        F.hll_sketch_agg("customer_id", precision_bits).alias("buyers"),
    )


def active_buyers(sketches: DataFrame, window_months: int = 12) -> DataFrame:
    """Estimate distinct buyers per category for each month and over the trailing `window_months`.

    `sketches` can be any union of `buyer_sketches` outputs.
    """
    merged = sketches.groupBy("product_category", "purchase_month").agg(
        F.sum("row_count").alias("row_count"), F.hll_union_agg("buyers").alias("buyers")
    )
    month_no = month_index(F.col("purchase_month"))
    trailing_window = (
        Window.partitionBy("product_category")
        .orderBy(month_no)
        .rangeBetween(1 - window_months, 0)
    )
    return merged.select(
        "product_category",
        "purchase_month",
        "row_count",
        F.hll_sketch_estimate("buyers").alias("month_customers"),
        F.hll_sketch_estimate(F.hll_union_agg("buyers").over(trailing_window)).alias(
            "trailing_customers"
        ),
    )
