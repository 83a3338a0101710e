"""Named aggregates over cleaned purchases. They can be combined in a single `agg` call, which needs only one shuffle."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillmark.functions.dates import timestamp_literal, whole_days_between
from tillmark.functions.purchase import is_conversion
from tillmark.settings import CLV_FREQUENCY, CLV_LIFESPAN


def row_count() -> Column:
    """Count rows, including duplicates."""
    return F.count("*").alias("row_count")


def total_purchase() -> Column:
    """Sum purchase amounts, net of refunds."""
    return F.zeroifnull(F.sum("total_purchase_amount")).alias("total_purchase")


def total_returns() -> Column:
    """Sum returned units."""
    return F.zeroifnull(F.sum("returns")).alias("total_returns")


def net_revenue() -> Column:
    """Subtract returned units from the purchase total. The units differ, but this is the business definition."""
    return (total_purchase() - total_returns()).alias("net_revenue")


def lifetime_value_from_revenue(
    revenue: Column, frequency: float = CLV_FREQUENCY, lifespan: float = CLV_LIFESPAN
) -> Column:
    """The customer lifetime value (CLV) that a net revenue stands for."""
    return (revenue * frequency * lifespan).alias("customer_lifetime_value")


def lifetime_value(
    frequency: float = CLV_FREQUENCY, lifespan: float = CLV_LIFESPAN
) -> Column:
    """Customer lifetime value: never null, never capped, possibly negative."""
    return lifetime_value_from_revenue(net_revenue(), frequency, lifespan)


def rounded_lifetime_value() -> Column:
    """Round CLV to two decimals so that floating-point summation order does not affect ranks and ties."""
    return F.round(lifetime_value(), 2).alias("customer_lifetime_value")


def purchase_frequency() -> Column:
    """Count purchases with a valid date, including duplicate dates."""
    return F.count("purchase_date").alias("purchase_frequency")


def last_purchase_date() -> Column:
    """Return the latest valid purchase date, even if it is in the future."""
    return F.max("purchase_date").alias("last_purchase_date")


def days_since_last_purchase(as_of: datetime) -> Column:
    """Count whole days from the latest valid purchase date to `as_of`."""
    return whole_days_between(last_purchase_date(), timestamp_literal(as_of)).alias(
        "days_since_last_purchase"
    )


def category_counts(categories: Sequence[str]) -> Column:
    """Count purchases in each of `categories`, returning null if every purchase has a null category."""
    category = F.col("product_category")
    counts = F.array(*(F.count_if(category == name) for name in categories)).cast(
        "array<bigint>"
    )
    return F.when(F.count(category) > 0, counts).alias("category_counts")


def first_by_row_id(column: str) -> Column:
    """Return the column's value from the row with the lowest `row_id`, even if it is null."""
    return F.min_by(column, "row_id").alias(column)


def last_churn_label() -> Column:
    """Return the last non-null churn label in `row_id` order."""
    return F.max_by("churn", F.when(F.isnotnull("churn"), F.col("row_id"))).alias(
        "churn"
    )


def churn_rate() -> Column:
    """Compute the percentage of labelled rows that are marked as churned."""
    return (F.avg("churn") * 100).alias("churn_rate")


def total_visits() -> Column:
    """Sum units sold as a proxy for visits."""
    return F.zeroifnull(F.sum("quantity")).alias("total_visits")


def conversions() -> Column:
    """Count purchases with a positive amount."""
    return F.count_if(is_conversion()).alias("conversions")


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return 100 * numerator / denominator, or null if the denominator is 0."""
    return F.try_divide(numerator, denominator) * 100


def conversion_rate() -> Column:
    """Compute conversions as a percentage of visits."""
    return percentage(conversions(), total_visits()).alias("conversion_rate")


def kpis() -> list[Column]:
    """Return the KPI aggregates in reporting order."""
    return [row_count(), churn_rate(), total_visits(), conversions(), conversion_rate()]
