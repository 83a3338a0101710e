"""Queries for customer rankings, segments and distributions."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.models.clusters import cluster_customers
from tillmark.operators import segments
from tillmark.operators.distributions import (
    customer_values,
    density,
    density_overlay,
    histogram,
)
from tillmark.queries.common import (
    CUSTOMERS,
    read_cleaned_purchases,
    read_raw_purchases,
)
from tillmark.session import materialise, scratch_folder
from tillmark.settings import HISTORY_AS_OF
from tillmark.sources.versions import write_parquet

_CHARTED = ("customer_age", "customer_lifetime_value")
_ROUNDED_CUSTOMERS = f"""(SELECT * REPLACE (round(customer_lifetime_value, 2) AS customer_lifetime_value)
    FROM {CUSTOMERS})"""
_CHARTED_VALUES = f"""(FROM (
    SELECT 'customer_age' AS column_name, first(customer_age ORDER BY row_id)::DOUBLE AS x
    FROM purchases GROUP BY customer_id
    UNION ALL SELECT 'customer_lifetime_value', customer_lifetime_value FROM {_ROUNDED_CUSTOMERS})
    WHERE x IS NOT NULL)"""


def age_group_customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise lifetime value and churn by age group, counting each customer once."""
    return segments.age_group_summary(read_raw_purchases(spark, data_dir))


AGE_GROUP_CUSTOMER_SUMMARY_SQL = f"""
SELECT age_group, count(*) AS customers, sum(customer_lifetime_value) AS total_clv,
    avg(customer_lifetime_value) AS mean_clv, median(customer_lifetime_value) AS median_clv,
    100 * avg(first_churn) AS customer_churn_rate
FROM {CUSTOMERS} GROUP BY age_group"""


def top_customers_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five customers by lifetime value for each age group and churn status."""
    return segments.top_customers(read_raw_purchases(spark, data_dir))


TOP_CUSTOMERS_BY_AGE_GROUP_SQL = f"""
SELECT age_group, first_churn AS churn, (row_number() OVER (PARTITION BY age_group, first_churn
    ORDER BY customer_lifetime_value DESC, customer_id))::INTEGER AS clv_rank, customer_id, customer_lifetime_value
FROM {_ROUNDED_CUSTOMERS} WHERE first_churn IN (0, 1) QUALIFY clv_rank <= 5"""


def clv_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """All customers ranked by lifetime value, with decile and running share, to show how concentrated value is."""
    return segments.value_ranking(read_raw_purchases(spark, data_dir))


CLV_DECILES_SQL = f"""
SELECT customer_id, customer_lifetime_value, row_number() OVER best_first AS clv_rank,
    (1 + 10 * (row_number() OVER best_first - 1) // count(*) OVER ())::INTEGER AS decile,
    sum(cents) OVER best_first / nullif(sum(cents) OVER (), 0) AS running_share
FROM (SELECT *, (100 * customer_lifetime_value)::BIGINT AS cents FROM {_ROUNDED_CUSTOMERS})
WINDOW best_first AS (ORDER BY cents DESC, customer_id)"""


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value for campaign targeting."""
    return segments.rfm_scores(read_cleaned_purchases(spark, data_dir), HISTORY_AS_OF)


RFM_SCORES_SQL = f"""
SELECT customer_id, days_since_last_purchase, purchase_frequency, customer_lifetime_value,
    (1 + 5 * (rank() OVER (ORDER BY days_since_last_purchase DESC) - 1) // count(*) OVER ())::INTEGER AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY purchase_frequency) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY customer_lifetime_value) - 1) // count(*) OVER ())::INTEGER AS monetary_score
FROM {_ROUNDED_CUSTOMERS} WHERE purchase_frequency > 0"""


def category_preference_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loyalty, returns, lifetime value and churn of customers by their favourite category."""
    return segments.category_preferences(read_raw_purchases(spark, data_dir))


CATEGORY_PREFERENCE_REPORT_SQL = f"""
WITH favourites AS (
    SELECT customer_id, product_category AS favourite_category,
        count(*) / sum(count(*)) OVER (PARTITION BY customer_id) AS share
    FROM purchases WHERE product_category IS NOT NULL GROUP BY customer_id, product_category
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, product_category) = 1)
SELECT favourite_category, count(*) AS customers, avg(share) AS mean_favourite_share,
    count(*) FILTER (customer_id IN (SELECT customer_id FROM purchases WHERE returns > 1)) AS high_returns_customers,
    avg(customer_lifetime_value) AS mean_clv, 100 * avg(first_churn) AS customer_churn_rate
FROM favourites JOIN {CUSTOMERS} USING (customer_id) GROUP BY favourite_category"""


def approx_clv_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated quantiles of lifetime value, overall and per age group, for choosing caps and bin widths."""
    return segments.value_quantiles(read_raw_purchases(spark, data_dir))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per category and month, and over the trailing year, from stored mergeable sketches."""
    sketches = segments.buyer_sketches(read_cleaned_purchases(spark, data_dir))
    return segments.active_buyers(
        write_parquet(sketches, scratch_folder(spark, "buyer-sketches"))
    )


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five segments of customers with similar recency, frequency and lifetime value."""
    return cluster_customers(read_cleaned_purchases(spark, data_dir), HISTORY_AS_OF)


def customer_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers binned by age and by lifetime value, with bin widths chosen from the data."""
    return histogram(customer_values(read_raw_purchases(spark, data_dir), _CHARTED))


CUSTOMER_HISTOGRAM_SQL = f"""
WITH spreads AS (
    SELECT column_name, count(*) AS n, min(x) AS low, max(x) - min(x) AS r,
        quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS q FROM {_CHARTED_VALUES} GROUP BY column_name),
scales AS (
    SELECT *, CASE WHEN r = 0 THEN 1 ELSE ceil(r / least(r / (log2(n) + 1), nullif(2 * q / cbrt(n), 0))) END::BIGINT
        AS bin_count FROM spreads)
SELECT column_name, least(floor((x - low) * bin_count / nullif(r, 0)), bin_count - 1)::BIGINT AS bin_index, bin_count,
    low + bin_index * r / bin_count AS bin_low, low + (bin_index + 1) * r / bin_count AS bin_high, count(*) AS customers
FROM {_CHARTED_VALUES} JOIN scales USING (column_name) GROUP BY column_name, bin_index, bin_count, low, r"""


def customer_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """The smooth distribution of age and of lifetime value over customers, at 200 points each."""
    return density(customer_values(read_raw_purchases(spark, data_dir), _CHARTED))


CUSTOMER_DENSITY_SQL = f"""
WITH grid AS (
    SELECT column_name, point_index, low + point_index * (high - low) / 199 AS grid_value, bandwidth
    FROM (SELECT column_name, min(x) AS low, max(x) AS high, stddev_samp(x) * count(*) ^ -0.2 AS bandwidth,
        unnest(range(200))::INTEGER AS point_index FROM {_CHARTED_VALUES} GROUP BY column_name) WHERE low < high)
SELECT * REPLACE (CASE WHEN density < 1e-30 THEN 0 ELSE density END AS density) FROM (
    SELECT grid.*, avg(exp(-0.5 * ((grid_value - x) / bandwidth) ^ 2) / (bandwidth * sqrt(2 * pi()))) AS density
    FROM grid JOIN {_CHARTED_VALUES} USING (column_name) GROUP BY ALL)"""


def customer_kde(spark: SparkSession, data_dir: str) -> DataFrame:
    """The density of lifetime value, also scaled to customers per bin so that it can be drawn over the histogram."""
    clv_df = materialise(
        customer_values(
            read_raw_purchases(spark, data_dir), ["customer_lifetime_value"]
        )
    )
    return density_overlay(histogram(clv_df), density(clv_df))


CUSTOMER_KDE_SQL = f"""
SELECT curve.*, density * scale AS customers_per_bin FROM ({CUSTOMER_DENSITY_SQL}) curve
JOIN (SELECT column_name, sum(customers) * max(bin_high - bin_low) AS scale FROM ({CUSTOMER_HISTOGRAM_SQL}) GROUP BY 1)
    USING (column_name) WHERE column_name = 'customer_lifetime_value'"""
