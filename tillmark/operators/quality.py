"""Data quality checks for issues in raw purchases that would break or bias the metrics and models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.functions import measures
from tillmark.functions.purchase import has_churn_label, net_amount
from tillmark.operators.cleaning import cast_purchase_date
from tillmark.operators.customers import aggregate_by_customer, drop_null_customers
from tillmark.operators.partitions import gathered
from tillmark.schema import RAW_COLUMNS


def _build_quality_rules(first_year: int, last_year: int) -> dict[str, Column]:
    return {
        "no_customer": F.isnull("customer_id"),
        "no_date": F.isnull("purchase_date") & F.isnull("unreadable_date"),
        "unreadable_date": F.isnotnull("unreadable_date"),
        "date_out_of_range": ~F.year("purchase_date").between(first_year, last_year),
        "no_category": F.isnull("product_category"),
        "no_returns": F.isnull("returns"),
        "bad_amount": F.isnull("total_purchase_amount")
        | (F.col("total_purchase_amount") < 0),
        "bad_quantity": F.zeroifnull("quantity") <= 0,
        "age_mismatch": ~F.equal_null("age", "customer_age"),
        "bad_churn": ~has_churn_label(),
    }


def quality_report(raw: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Count the rows and customers that fail each rule. Valid dates range from `first_year` to `last_year`.

    Failures are pre-aggregated by customer, so all the distinct counts come from one scan and one shuffle.
    """
    rules = _build_quality_rules(first_year, last_year)
    flagged = cast_purchase_date(raw).withColumns(rules)
    failing_customer = F.when(F.greatest(*rules), F.col("customer_id")).alias(
        "customer_id"
    )
    failure_counts = flagged.groupBy(failing_customer).agg(
        measures.row_count(),
        *(F.count_if(rule).alias(rule) for rule in rules),
        *(
            F.min(F.when(F.col(rule), F.col("row_id"))).alias(f"first_{rule}")
            for rule in rules
        ),
    )
    rule_summaries = [
        F.struct(
            F.lit(rule).alias("rule_name"),
            F.zeroifnull(F.sum(rule)).alias("failed_rows"),
            F.try_divide(F.sum(rule), F.sum("row_count")).alias("failed_share"),
            F.count(F.when(F.col(rule) > 0, F.col("customer_id"))).alias(
                "failed_customers"
            ),
            F.min(f"first_{rule}").alias("first_row_id"),
        )
        for rule in rules
    ]
    return failure_counts.agg(F.inline(F.array(*rule_summaries)))


def find_attribute_conflicts(raw: DataFrame, max_age_gap: int = 3) -> DataFrame:
    """Find customers with conflicting gender, churn or age values.

    Ages may differ by up to `max_age_gap`, which should be the number of years the data spans.
    """
    customers = aggregate_by_customer(
        raw,
        measures.row_count(),
        F.sort_array(F.collect_set("gender")).alias("genders"),
        F.count_if(F.col("churn") == 1).alias("churned_rows"),
        F.count_if(F.col("churn") == 0).alias("active_rows"),
        F.min("customer_age").alias("min_age"),
        F.max("customer_age").alias("max_age"),
    )
    return customers.where(
        (F.size("genders") > 1)
        | (F.least("churned_rows", "active_rows") > 0)
        | (F.col("max_age") - F.col("min_age") > max_age_gap)
    )


def find_duplicate_purchases(raw: DataFrame) -> DataFrame:
    """Groups of rows that are equal in every raw column, and the lifetime value that the surplus copies add."""
    groups = (
        gathered(raw, raw.count(), *RAW_COLUMNS)
        .groupBy(*RAW_COLUMNS)
        .agg(
            F.min("row_id").alias("first_row_id"),
            F.max("row_id").alias("last_row_id"),
            F.count("*").alias("copies"),
        )
    )
    clv_excess = F.when(
        F.isnotnull("customer_id"),
        measures.lifetime_value_from_revenue((F.col("copies") - 1) * net_amount()),
    )
    duplicates = groups.where(F.col("copies") > 1)
    return duplicates.select(
        "first_row_id",
        "last_row_id",
        "customer_id",
        "copies",
        clv_excess.alias("clv_excess"),
    )


def find_heavy_customers(purchases: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find customers with at least `min_share` of the rows that have a customer ID.

    Counts are exact, since counting a single column is cheap.
    """
    total_rows = drop_null_customers(purchases).agg(F.count("*")).scalar()
    row_counts = aggregate_by_customer(
        purchases, F.count("*").alias("estimated_rows")
    ).withColumn("total_rows", total_rows)
    shares = row_counts.withColumn(
        "estimated_share", F.col("estimated_rows") / F.col("total_rows")
    )
    return shares.where(F.col("estimated_share") >= min_share)
