"""Row-level column expressions for purchases."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillmark.settings import HIGH_RETURNS_THRESHOLD

UNKNOWN = "Unknown"

# Bounded reporting age bands as (label, minimum age, maximum age). Both bounds are inclusive.
_CLOSED_AGE_BANDS = (("25-34", 25, 34), ("35-44", 35, 44), ("45-54", 45, 54))


def age_group(age: Column) -> Column:
    """Map an age to its reporting band. Nulls and fractional ages between two bands map to `UNKNOWN`."""
    band = F.when(age < 25, "Under 25")
    for label, min_age, max_age in _CLOSED_AGE_BANDS:
        band = band.when(age.between(min_age, max_age), label)
    return band.when(age >= 55, "55+").otherwise(UNKNOWN).alias("age_group")


def is_conversion() -> Column:
    """Check whether the purchase amount is positive. Gifts and refunds do not count as conversions."""
    return F.col("total_purchase_amount") > 0


def net_amount() -> Column:
    """Subtract returns from the purchase amount, treating nulls as 0."""
    return F.zeroifnull("total_purchase_amount") - F.zeroifnull("returns")


def revenue_per_purchase() -> Column:
    """Return the purchase amount per unit, or null if the quantity is 0."""
    return F.try_divide("total_purchase_amount", "quantity").alias(
        "revenue_per_purchase"
    )


def high_returns(threshold: float = HIGH_RETURNS_THRESHOLD) -> Column:
    """Flag purchases with more than `threshold` returned units."""
    return (F.zeroifnull("returns") > threshold).alias("high_returns")


def has_churn_label() -> Column:
    """Check whether churn is 0 or 1. The result is never null."""
    return F.coalesce(F.col("churn").isin(0, 1), F.lit(False))
