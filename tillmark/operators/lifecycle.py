"""Customer lifecycle metrics: acquisition, retention and churn over time.

Every window here runs over monthly aggregates, so its size does not depend on the number of purchases.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillmark.functions import measures
from tillmark.functions.dates import timestamp_literal, month_index, month_start
from tillmark.functions.purchase import UNKNOWN, age_group, has_churn_label
from tillmark.operators.customers import aggregate_by_customer, drop_null_customers
from tillmark.operators.history import with_history
from tillmark.operators.ordering import quantile, cumulative_value_counts


def _monthly_activity(purchases: DataFrame) -> DataFrame:
    """Aggregate net revenue per customer for each `month` in which they made a purchase."""
    return (
        drop_null_customers(purchases)
        .groupBy("customer_id", month_start(F.col("purchase_date")).alias("month"))
        .agg(measures.net_revenue())
        .dropna(subset="month")
    )


def cohort_retention(purchases: DataFrame) -> DataFrame:
    """Compute monthly retention and net revenue for customer cohorts defined by first purchase month."""
    first_month = F.min("month").over(Window.partitionBy("customer_id"))
    months_since = month_index(F.col("month")) - month_index(F.col("cohort_month"))
    cohort_activity = (
        _monthly_activity(purchases)
        .withColumn("cohort_month", first_month)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(
            F.count("*").alias("active_customers"),
            F.sum("net_revenue").alias("net_revenue"),
        )
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    cohort_size = F.first("active_customers").over(cohort_window)
    return cohort_activity.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        (F.col("active_customers") / cohort_size).alias("retention"),
        "net_revenue",
        (F.sum("net_revenue").over(cohort_window) / cohort_size).alias(
            "revenue_per_customer_to_date"
        ),
    )


def customer_flow(purchases: DataFrame) -> DataFrame:
    """Break down monthly buyers and net revenue into new, retained from the prior month, and returning after a gap."""
    month = month_index(F.col("month"))
    month_gap = month - F.lag(month).over(
        Window.partitionBy("customer_id").orderBy("month")
    )
    buyer_kind = (
        F.when(month_gap == 1, "retained")
        .when(month_gap > 1, "returning")
        .otherwise("new")
    )
    return (
        _monthly_activity(purchases)
        .withColumn("buyer_kind", buyer_kind)
        .groupBy(F.col("month").alias("purchase_month"), "buyer_kind")
        .agg(F.count("*").alias("customers"), F.sum("net_revenue").alias("net_revenue"))
    )


def estimate_survival(purchases: DataFrame, as_of: datetime) -> DataFrame:
    """Estimate the Kaplan-Meier probability of survival beyond each `tenure_months`, per age group.

    Tenure is measured in calendar months from the first purchase. It ends at the last purchase for customers whose
    latest label is churned. Active customers are right-censored at the later of `as_of` and their last purchase.
    """
    customers = aggregate_by_customer(
        purchases,
        age_group(measures.first_by_row_id("customer_age")),
        measures.last_churn_label(),
        F.min("purchase_date").alias("first_purchase_date"),
        measures.last_purchase_date(),
    ).where(has_churn_label() & F.isnotnull("first_purchase_date"))
    end_date = F.greatest(
        "last_purchase_date", F.when(F.col("churn") == 0, timestamp_literal(as_of))
    )
    tenure = month_index(end_date) - month_index(F.col("first_purchase_date"))
    tenure_counts = customers.groupBy("age_group", tenure.alias("tenure_months")).agg(
        F.count("*").alias("customers"), F.sum("churn").alias("churned")
    )
    age_group_window = Window.partitionBy("age_group")
    at_risk = (
        F.sum("customers")
        .over(age_group_window.orderBy(F.desc("tenure_months")))
        .alias("at_risk")
    )
    survival = F.product(1 - F.col("churned") / F.col("at_risk")).over(
        age_group_window.orderBy("tenure_months")
    )
    return tenure_counts.select(
        "age_group", "tenure_months", at_risk, "churned"
    ).withColumn("survival", survival)


def repurchase_intervals(purchases: DataFrame) -> DataFrame:
    """Compute the mean, median and p90 days since the previous purchase, by category of the repeat purchase."""
    intervals = with_history(purchases).select(
        F.coalesce("product_category", F.lit(UNKNOWN)).alias("product_category"),
        F.col("days_since_previous").alias("value"),
    )
    return (
        cumulative_value_counts(intervals, "product_category")
        .groupBy("product_category")
        .agg(
            F.sum("count").alias("repeat_purchases"),
            (F.sum(F.col("value") * F.col("count")) / F.sum("count")).alias(
                "mean_days"
            ),
            quantile(0.5).alias("median_days"),
            quantile(0.9).alias("p90_days"),
        )
    )
