"""Purchase-level queries: cleaning, derived columns and data quality checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.functions import purchase
from tillmark.operators import cleaning, quality
from tillmark.operators.ordering import with_row_number
from tillmark.queries.common import (
    AGE_GROUP,
    CLEANED,
    VALID_DATE,
    read_cleaned_purchases,
    read_raw_purchases,
)
from tillmark.schema import CLEAN_COLUMNS, RAW_COLUMNS


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null returns, drop the name and duplicate age columns, and parse dates, flagging unparseable ones."""
    flag = F.isnotnull("unreadable_date").alias("date_unreadable")
    return read_cleaned_purchases(spark, data_dir).select(
        "row_id", *CLEAN_COLUMNS, flag
    )


CLEAN_TRANSACTIONS_SQL = f"""
SELECT c.*, p.purchase_date IS NOT NULL AND c.purchase_date IS NULL AS date_unreadable
FROM {CLEANED} c JOIN purchases p USING (row_id)"""


def fill_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each purchase's returned units, filling nulls with 0."""
    return cleaning.fill_returns(read_raw_purchases(spark, data_dir)).select(
        "row_id", "returns"
    )


FILL_RETURNS_SQL = "SELECT row_id, coalesce(returns, 0) AS returns FROM purchases"


def drop_sensitive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the customer name and duplicate age columns so the raw purchases can be shared."""
    return cleaning.drop_sensitive_columns(read_raw_purchases(spark, data_dir))


DROP_SENSITIVE_COLUMNS_SQL = "SELECT * EXCLUDE (customer_name, age) FROM purchases"


def parse_purchase_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each purchase date as a timestamp, keeping the raw string when parsing fails."""
    parsed = cleaning.cast_purchase_date(read_raw_purchases(spark, data_dir))
    return parsed.select("row_id", "purchase_date", "unreadable_date")


PARSE_PURCHASE_DATE_SQL = f"""
SELECT row_id, c.purchase_date, CASE WHEN c.purchase_date IS NULL THEN p.purchase_date END AS unreadable_date
FROM {CLEANED} c JOIN purchases p USING (row_id)"""


def filter_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases with a positive amount."""
    conversions = read_raw_purchases(spark, data_dir).where(purchase.is_conversion())
    return conversions.select("row_id", "customer_id", "total_purchase_amount")


FILTER_CONVERSIONS_SQL = """
SELECT row_id, customer_id, total_purchase_amount FROM purchases WHERE total_purchase_amount > 0"""


def high_returns_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag purchases with more than one returned unit."""
    return read_raw_purchases(spark, data_dir).select("row_id", purchase.high_returns())


HIGH_RETURNS_FLAG_SQL = (
    "SELECT row_id, coalesce(returns > 1, false) AS high_returns FROM purchases"
)


def revenue_per_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the revenue per unit for each purchase."""
    return read_raw_purchases(spark, data_dir).select(
        "row_id", purchase.revenue_per_purchase()
    )


REVENUE_PER_PURCHASE_SQL = """
SELECT row_id, total_purchase_amount / nullif(quantity, 0) AS revenue_per_purchase FROM purchases"""


def age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket the customer's age at each purchase into a reporting age group."""
    return read_raw_purchases(spark, data_dir).select(
        "row_id", "customer_age", purchase.age_group(F.col("customer_age"))
    )


AGE_GROUP_SQL = f"SELECT row_id, customer_age, {AGE_GROUP} AS age_group FROM purchases"


def row_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each purchase a contiguous zero-based index ordered by `row_id`, which may have gaps."""
    return with_row_number(
        read_raw_purchases(spark, data_dir).select("row_id"), ["row_id"], "row_index"
    )


ROW_IDENTITY_SQL = (
    "SELECT row_id, row_number() OVER (ORDER BY row_id) - 1 AS row_index FROM purchases"
)


def purchase_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and customers failing each of ten data quality rules; the expected date range is 2021 to 2023."""
    return quality.quality_report(
        read_raw_purchases(spark, data_dir), first_year=2021, last_year=2023
    )


PURCHASE_QUALITY_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{rule}' AS rule_name, count(*) FILTER (failed) AS failed_rows,
        count(*) FILTER (failed) / nullif(count(*), 0) AS failed_share,
        count(DISTINCT customer_id) FILTER (failed) AS failed_customers, min(row_id) FILTER (failed) AS first_row_id
    FROM (SELECT *, {failure_condition} AS failed FROM purchases)"""
    for rule, failure_condition in {
        "no_customer": "customer_id IS NULL",
        "no_date": "purchase_date IS NULL",
        "unreadable_date": f"purchase_date IS NOT NULL AND {VALID_DATE} IS NULL",
        "date_out_of_range": f"year({VALID_DATE}) NOT BETWEEN 2021 AND 2023",
        "no_category": "product_category IS NULL",
        "no_returns": "returns IS NULL",
        "bad_amount": "coalesce(total_purchase_amount, -1) < 0",
        "bad_quantity": "coalesce(quantity, 0) <= 0",
        "age_mismatch": "age IS DISTINCT FROM customer_age",
        "bad_churn": "coalesce(churn, 2) NOT IN (0, 1)",
    }.items()
)


def double_booked_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases booked more than once, and how much they inflate lifetime value."""
    return quality.find_duplicate_purchases(read_raw_purchases(spark, data_dir))


DOUBLE_BOOKED_PURCHASES_SQL = f"""
SELECT min(row_id) AS first_row_id, max(row_id) AS last_row_id, customer_id, count(*) AS copies,
    CASE WHEN customer_id IS NOT NULL
        THEN 3 * (count(*) - 1) * (coalesce(total_purchase_amount, 0) - coalesce(returns, 0)) END AS clv_excess
FROM purchases GROUP BY {", ".join(RAW_COLUMNS)} HAVING count(*) > 1"""


def customer_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with conflicting gender, churn label or age values across purchases."""
    return quality.find_attribute_conflicts(read_raw_purchases(spark, data_dir))


CUSTOMER_ATTRIBUTE_CONFLICTS_SQL = """
SELECT customer_id, count(*) AS row_count, list_sort(list_distinct(list(gender))) AS genders,
    count(*) FILTER (churn = 1) AS churned_rows, count(*) FILTER (churn = 0) AS active_rows,
    min(customer_age) AS min_age, max(customer_age) AS max_age
FROM purchases WHERE customer_id IS NOT NULL GROUP BY customer_id
HAVING count(DISTINCT gender) > 1 OR (churned_rows > 0 AND active_rows > 0) OR max_age - min_age > 3"""


def heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find skewed customer keys (shared or trade accounts) with at least 0.1% of the rows that have a customer ID."""
    return quality.find_heavy_customers(read_raw_purchases(spark, data_dir))


HEAVY_CUSTOMERS_SQL = """
SELECT customer_id, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows,
    count(*) / sum(count(*)) OVER () AS estimated_share
FROM purchases WHERE customer_id IS NOT NULL GROUP BY customer_id QUALIFY estimated_share >= 0.001"""
