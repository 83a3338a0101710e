"""Customer-level measures, returned as aggregates or attached to each purchase."""

from pyspark.sql import Column, DataFrame, SparkSession

from tillmark.functions import measures
from tillmark.operators.customers import (
    category_crosstab,
    unpivot_crosstab,
    collect_categories,
    get_first_purchases,
    aggregate_by_customer,
    with_customer_measures,
)
from tillmark.plans.preparation import prepared_rows
from tillmark.queries.common import (
    CATEGORY_COUNTS,
    CUSTOMERS,
    category_cells_sql,
    read_cleaned_purchases,
    prepared_sql,
    read_raw_purchases,
)
from tillmark.session import scratch_folder
from tillmark.settings import HISTORY_AS_OF
from tillmark.sources.versions import write_parquet


def customer_clv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's total purchases, total returns, net revenue and lifetime value."""
    totals = (
        measures.total_purchase(),
        measures.total_returns(),
        measures.net_revenue(),
        measures.lifetime_value(),
    )
    return aggregate_by_customer(read_raw_purchases(spark, data_dir), *totals)


CUSTOMER_CLV_SQL = f"""
SELECT customer_id, total_purchase, total_returns, net_revenue, customer_lifetime_value FROM {CUSTOMERS}"""


def customer_total_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the purchase amounts per customer."""
    return aggregate_by_customer(
        read_raw_purchases(spark, data_dir), measures.total_purchase()
    )


CUSTOMER_TOTAL_PURCHASE_SQL = f"SELECT customer_id, total_purchase FROM {CUSTOMERS}"


def customer_total_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the returned units per customer."""
    return aggregate_by_customer(
        read_raw_purchases(spark, data_dir), measures.total_returns()
    )


CUSTOMER_TOTAL_RETURNS_SQL = f"SELECT customer_id, total_returns FROM {CUSTOMERS}"


def customer_net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net revenue (purchases minus returns) per customer."""
    return aggregate_by_customer(
        read_raw_purchases(spark, data_dir), measures.net_revenue()
    )


CUSTOMER_NET_REVENUE_SQL = f"SELECT customer_id, net_revenue FROM {CUSTOMERS}"


def customer_recency_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's count of dated purchases, last purchase date and days since that purchase."""
    recency = measures.last_purchase_date(), measures.days_since_last_purchase(
        HISTORY_AS_OF
    )
    return aggregate_by_customer(
        read_cleaned_purchases(spark, data_dir), measures.purchase_frequency(), *recency
    )


CUSTOMER_RECENCY_FREQUENCY_SQL = f"""
SELECT customer_id, purchase_frequency, last_purchase_date, days_since_last_purchase FROM {CUSTOMERS}"""


def purchase_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each customer's purchases with a valid date."""
    return aggregate_by_customer(
        read_cleaned_purchases(spark, data_dir), measures.purchase_frequency()
    )


PURCHASE_FREQUENCY_SQL = f"SELECT customer_id, purchase_frequency FROM {CUSTOMERS}"


def last_purchase_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest purchase date for each customer."""
    return aggregate_by_customer(
        read_cleaned_purchases(spark, data_dir), measures.last_purchase_date()
    )


LAST_PURCHASE_DATE_SQL = f"SELECT customer_id, last_purchase_date FROM {CUSTOMERS}"


def days_since_last_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of whole days between each customer's last purchase and `HISTORY_AS_OF`."""
    return aggregate_by_customer(
        read_cleaned_purchases(spark, data_dir),
        measures.days_since_last_purchase(HISTORY_AS_OF),
    )


DAYS_SINCE_LAST_PURCHASE_SQL = (
    f"SELECT customer_id, days_since_last_purchase FROM {CUSTOMERS}"
)


def category_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a customer-by-category crosstab to Parquet and return it unpivoted to long format."""
    crosstab_df = category_crosstab(read_raw_purchases(spark, data_dir))
    return unpivot_crosstab(
        write_parquet(crosstab_df, scratch_folder(spark, "crosstab"))
    )


CATEGORY_PIVOT_SQL = f"FROM {category_cells_sql()}"


def first_row_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's first purchase by `row_id`, so that charts count each customer once."""
    return get_first_purchases(read_cleaned_purchases(spark, data_dir))


FIRST_ROW_PER_CUSTOMER_SQL = f"FROM {prepared_sql()} QUALIFY row_id = min(row_id) OVER (PARTITION BY customer_id)"


def attach_clv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned purchase with its customer's lifetime value."""
    return prepared_rows(read_raw_purchases(spark, data_dir), ["row_id"])


ATTACH_CLV_SQL = f"FROM {prepared_sql()}"


def _attach_measure(purchases: DataFrame, measure: Column) -> DataFrame:
    enriched_df = with_customer_measures(purchases, measure)
    return enriched_df.select("row_id", "customer_id", enriched_df.columns[-1])


def attach_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each purchase with the customer's count of purchases with a valid date."""
    return _attach_measure(
        read_cleaned_purchases(spark, data_dir), measures.purchase_frequency()
    )


ATTACH_FREQUENCY_SQL = f"""
SELECT row_id, customer_id, purchase_frequency FROM purchases LEFT JOIN {CUSTOMERS} USING (customer_id)"""


def attach_last_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each purchase with the customer's latest purchase timestamp."""
    return _attach_measure(
        read_cleaned_purchases(spark, data_dir), measures.last_purchase_date()
    )


ATTACH_LAST_PURCHASE_SQL = f"""
SELECT row_id, customer_id, last_purchase_date FROM purchases LEFT JOIN {CUSTOMERS} USING (customer_id)"""


def attach_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each purchase with the customer's purchase count per category."""
    purchases = read_raw_purchases(spark, data_dir)
    return _attach_measure(
        purchases, measures.category_counts(collect_categories(purchases))
    )


ATTACH_CATEGORY_COUNTS_SQL = f"""
SELECT row_id, customer_id, category_counts FROM purchases LEFT JOIN {CATEGORY_COUNTS} USING (customer_id)"""
