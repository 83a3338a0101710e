"""Shared input readers and SQL fragments for the queries."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.operators.cleaning import clean_purchases
from tillmark.operators.encoding import Encoding, build_features_and_encoding
from tillmark.settings import HISTORY_AS_OF
from tillmark.sources.tables import read_table


def read_raw_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw purchase history."""
    return read_table(spark, data_dir, "purchases")


def read_cleaned_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the purchase history."""
    return clean_purchases(read_raw_purchases(spark, data_dir))


def build_history_features(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Encoding]:
    """Build features from the purchase history and return them with the fitted encoding."""
    return build_features_and_encoding(
        read_cleaned_purchases(spark, data_dir), HISTORY_AS_OF
    )


HISTORY_END = "TIMESTAMP '2023-12-31 12:00:00'"
FEED_END = "TIMESTAMP '2024-03-01 12:00:00'"

VALID_DATE = r"""CASE WHEN regexp_full_match(purchase_date, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
    AND purchase_date >= '0001' THEN try_strptime(purchase_date, '%Y-%m-%d %H:%M:%S') END"""
AGE_GROUP = """CASE WHEN customer_age IS NULL THEN 'Unknown' WHEN customer_age < 25 THEN 'Under 25'
    WHEN customer_age < 35 THEN '25-34' WHEN customer_age < 45 THEN '35-44' WHEN customer_age < 55 THEN '45-54'
    ELSE '55+' END"""
NET_REVENUE = "(coalesce(sum(total_purchase_amount), 0) - coalesce(sum(returns), 0))"
KPIS = """count(*) AS row_count, 100 * avg(churn) AS churn_rate, coalesce(sum(quantity), 0)::BIGINT AS total_visits,
    count(*) FILTER (total_purchase_amount > 0) AS conversions,
    100 * (count(*) FILTER (total_purchase_amount > 0) / nullif(sum(quantity), 0)) AS conversion_rate"""
PREDICTED_CLV = "CASE WHEN predicted_log_clv >= ln(160001) THEN 160000 ELSE exp(predicted_log_clv) - 1 END"

NEW_PURCHASES = """(SELECT DISTINCT * EXCLUDE (sent_at) FROM purchase_feed
    WHERE row_id NOT IN (SELECT row_id FROM purchases))"""
ALL_PURCHASES = f"(FROM purchases UNION ALL BY NAME FROM {NEW_PURCHASES})"


def days_between_sql(start: str, end: str) -> str:
    """Build a SQL expression for the number of 24-hour periods between two timestamps, rounded down."""
    return f"floor((epoch_us({end}) - epoch_us({start})) / 86400e6)::BIGINT"


def cleaned_sql(source: str = "purchases") -> str:
    """Build a SQL subquery that cleans the raw purchases in `source`."""
    return f"""(SELECT * EXCLUDE (age, customer_name)
        REPLACE ({VALID_DATE} AS purchase_date, coalesce(returns, 0) AS returns) FROM {source})"""


def customers_sql(source: str = "purchases", as_of: str = HISTORY_END) -> str:
    """Build a SQL subquery that aggregates the raw purchases in `source` by customer."""
    return f"""(SELECT customer_id, count(*) AS row_count,
        coalesce(sum(total_purchase_amount), 0) AS total_purchase, sum(returns) AS total_returns,
        {NET_REVENUE} AS net_revenue, 3 * {NET_REVENUE} AS customer_lifetime_value,
        count(purchase_date) AS purchase_frequency,
        min(purchase_date) AS first_purchase_date, max(purchase_date) AS last_purchase_date,
        {days_between_sql("max(purchase_date)", as_of)} AS days_since_last_purchase,
        first({AGE_GROUP} ORDER BY row_id) AS age_group, first(churn ORDER BY row_id) AS first_churn
        FROM {cleaned_sql(source)} WHERE customer_id IS NOT NULL GROUP BY customer_id)"""


def prepared_sql(source: str = "purchases") -> str:
    """A SQL subquery of the cleaned rows of a raw `source`, with their customer's lifetime value."""
    return f"""(FROM {cleaned_sql(source)} LEFT JOIN (
        SELECT customer_id, 3 * {NET_REVENUE} AS customer_lifetime_value FROM {source} GROUP BY customer_id)
        USING (customer_id))"""


def metrics_sql(source: str = "purchases") -> str:
    """Build a SQL subquery that derives metrics rows from the raw purchases in `source`."""
    return f"""(SELECT * REPLACE (purchase_date::VARCHAR AS purchase_date), {AGE_GROUP} AS age_group
        FROM {prepared_sql(source)})"""


def features_sql(source: str = "purchases", as_of: str = HISTORY_END) -> str:
    """Build a SQL subquery that derives features from the raw purchases in `source`, excluding category counts."""
    return f"""(SELECT row_id, customer_id, customer_age, gender, total_purchase_amount, returns,
        total_purchase_amount / nullif(quantity, 0) AS revenue_per_purchase, returns > 1 AS high_returns,
        purchase_frequency, days_since_last_purchase, churn, customer_lifetime_value
        FROM {cleaned_sql(source)} LEFT JOIN {customers_sql(source, as_of)} USING (customer_id))"""


CATEGORIES = """(SELECT product_category, (row_number() OVER (ORDER BY product_category) - 1)::INTEGER AS category_index
    FROM purchases WHERE customer_id IS NOT NULL AND product_category IS NOT NULL GROUP BY product_category)"""


def category_cells_sql(source: str = "purchases") -> str:
    """Build a SQL subquery that counts the purchases in `source` by customer and category.

    Each customer with a non-null category gets a row for every category in the purchase history.
    """
    return f"""(SELECT customer_id, product_category, category_index, coalesce(n, 0) AS purchase_count
        FROM (SELECT customer_id, unnest((SELECT list(product_category) FROM {CATEGORIES})) AS product_category
            FROM {source} WHERE customer_id IS NOT NULL AND product_category IS NOT NULL GROUP BY customer_id)
        JOIN {CATEGORIES} USING (product_category)
        LEFT JOIN (SELECT customer_id, product_category, count(*) AS n FROM {source} GROUP BY ALL)
            USING (customer_id, product_category))"""


CLEANED = cleaned_sql()
CUSTOMERS = customers_sql()
FEATURES = features_sql()
CATEGORY_COUNTS = f"""(SELECT customer_id, list(purchase_count ORDER BY category_index) AS category_counts
    FROM {category_cells_sql()} GROUP BY customer_id)"""
