"""Queries for the shop's key performance indicators (KPIs)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.functions import measures
from tillmark.operators.evaluation import error_report, inverse_transform_clv
from tillmark.operators.kpis import kpi_cube, kpi_intervals, monthly_kpis, shop_kpis
from tillmark.plans.preparation import prepared_rows
from tillmark.queries.common import (
    AGE_GROUP,
    CLEANED,
    KPIS,
    NET_REVENUE,
    PREDICTED_CLV,
    read_cleaned_purchases,
    read_raw_purchases,
)
from tillmark.session import scratch_folder
from tillmark.sources.tables import read_table
from tillmark.sources.versions import write_parquet


def business_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every cleaned purchase with its customer's lifetime value, and give the churn and conversion rates."""
    prepared = prepared_rows(read_raw_purchases(spark, data_dir), ["row_id"])
    return shop_kpis(write_parquet(prepared, scratch_folder(spark, "prepared")))


BUSINESS_METRICS_SQL = f"""
SELECT *, printf('%.2f%%', churn_rate) AS churn_rate_text, printf('%.2f%%', conversion_rate) AS conversion_rate_text
FROM (SELECT {KPIS} FROM purchases)"""


def churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of labelled purchases that are marked as churned."""
    return read_raw_purchases(spark, data_dir).agg(measures.churn_rate())


CHURN_RATE_SQL = f"SELECT churn_rate FROM (SELECT {KPIS} FROM purchases)"


def total_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the units sold as a proxy for visits."""
    return read_raw_purchases(spark, data_dir).agg(measures.total_visits())


TOTAL_VISITS_SQL = f"SELECT total_visits FROM (SELECT {KPIS} FROM purchases)"


def conversion_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count conversions (paid purchases)."""
    return read_raw_purchases(spark, data_dir).agg(measures.conversions())


CONVERSION_COUNT_SQL = f"SELECT conversions FROM (SELECT {KPIS} FROM purchases)"


def conversion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute paid purchases as a percentage of visits."""
    return read_raw_purchases(spark, data_dir).agg(measures.conversion_rate())


CONVERSION_RATE_SQL = f"SELECT conversion_rate FROM (SELECT {KPIS} FROM purchases)"


def format_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate, conversion rate and the logged lifetime value error as text with two decimals, for a summary."""
    rates = shop_kpis(read_raw_purchases(spark, data_dir)).select(
        F.col("churn_rate_text").alias("churn_rate"),
        F.col("conversion_rate_text").alias("conversion_rate"),
    )
    clv_mse = error_report(
        inverse_transform_clv(read_table(spark, data_dir, "clv_scores"))
    ).select(F.lit("clv_mse"), "mse_text")
    return rates.unpivot([], None, "metric_name", "metric_text").union(clv_mse)


FORMAT_METRICS_SQL = f"""
SELECT unnest(['churn_rate', 'conversion_rate']) AS metric_name,
    unnest([churn_rate_text, conversion_rate_text]) AS metric_text FROM ({BUSINESS_METRICS_SQL})
UNION ALL SELECT 'clv_mse', printf('%.2f', favg((actual_clv - {PREDICTED_CLV}) ^ 2)) FROM clv_scores"""


def monthly_kpi_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly KPIs and net revenue, with the year-over-year revenue change."""
    return monthly_kpis(read_cleaned_purchases(spark, data_dir))


MONTHLY_KPI_TREND_SQL = f"""
WITH months AS (
    SELECT date_trunc('month', purchase_date)::DATE AS purchase_month, {KPIS}, {NET_REVENUE} AS net_revenue
    FROM {CLEANED} WHERE purchase_date IS NOT NULL GROUP BY 1)
SELECT now.*, now.net_revenue - earlier.net_revenue AS yearly_change
FROM months now LEFT JOIN months earlier ON earlier.purchase_month + INTERVAL 1 YEAR = now.purchase_month"""


def segment_kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a KPI cube over age group, gender, category and payment method."""
    return kpi_cube(read_raw_purchases(spark, data_dir))


SEGMENT_KPI_CUBE_SQL = f"""
SELECT coalesce(a, 'All') AS age_group, coalesce(g, 'All') AS gender, coalesce(c, 'All') AS product_category,
    coalesce(m, 'All') AS payment_method, grouping(a, g, c, m)::INTEGER AS rolled_up,
    count(DISTINCT customer_id) AS customers, coalesce(sum(total_purchase_amount), 0) AS revenue, {KPIS}
FROM (SELECT *, {AGE_GROUP} AS a, coalesce(gender, 'Unknown') AS g, coalesce(product_category, 'Unknown') AS c,
    coalesce(payment_method, 'Unknown') AS m FROM purchases)
GROUP BY CUBE (a, g, c, m) HAVING count(*) > 0"""


def bootstrap_kpi_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn and conversion rates with 95% confidence intervals from 200 bootstrap resamples."""
    return kpi_intervals(read_raw_purchases(spark, data_dir))
