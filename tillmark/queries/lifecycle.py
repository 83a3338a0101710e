"""How customers come, return and leave: the evidence for the lifespan in lifetime value and for the churn label."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.operators import lifecycle
from tillmark.queries.common import (
    CLEANED,
    CUSTOMERS,
    HISTORY_END,
    NET_REVENUE,
    read_cleaned_purchases,
)
from tillmark.queries.features import POINT_IN_TIME_FEATURES_SQL
from tillmark.settings import HISTORY_AS_OF


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and cumulative revenue per customer for each monthly cohort."""
    return lifecycle.cohort_retention(read_cleaned_purchases(spark, data_dir))


COHORT_RETENTION_SQL = f"""
WITH members AS (
    SELECT customer_id, date_trunc('month', first_purchase_date)::DATE AS cohort_month,
        count(*) OVER (PARTITION BY date_trunc('month', first_purchase_date)) AS cohort_size FROM {CUSTOMERS}),
cells AS (
    SELECT cohort_month, date_diff('month', cohort_month, purchase_date)::INTEGER AS months_since, cohort_size,
        count(DISTINCT customer_id) AS active_customers, count(DISTINCT customer_id) / cohort_size AS retention,
        {NET_REVENUE} AS net_revenue
    FROM {CLEANED} JOIN members USING (customer_id) WHERE purchase_date IS NOT NULL GROUP BY 1, 2, 3)
SELECT *, sum(net_revenue) OVER (PARTITION BY cohort_month ORDER BY months_since) / cohort_size
    AS revenue_per_customer_to_date FROM cells"""


def monthly_customer_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split monthly customer counts and net revenue into new, retained and returning, for growth accounting."""
    return lifecycle.customer_flow(read_cleaned_purchases(spark, data_dir))


MONTHLY_CUSTOMER_FLOW_SQL = f"""
WITH dated AS (SELECT *, date_trunc('month', purchase_date)::DATE AS purchase_month FROM {CLEANED})
SELECT purchase_month,
    CASE WHEN first_purchase_date >= purchase_month THEN 'new' WHEN bought_before THEN 'retained' ELSE 'returning'
        END AS buyer_kind,
    count(DISTINCT customer_id) AS customers, {NET_REVENUE} AS net_revenue
FROM dated JOIN {CUSTOMERS} USING (customer_id) LEFT JOIN (
    SELECT DISTINCT customer_id, (purchase_month + INTERVAL 1 MONTH)::DATE AS purchase_month, true AS bought_before
    FROM dated) USING (customer_id, purchase_month)
WHERE purchase_month IS NOT NULL GROUP BY 1, 2"""


def customer_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate Kaplan-Meier survival by age group and month of tenure, to validate the assumed lifespan."""
    return lifecycle.estimate_survival(
        read_cleaned_purchases(spark, data_dir), HISTORY_AS_OF
    )


CUSTOMER_SURVIVAL_SQL = f"""
WITH tenures AS (
    SELECT age_group, churn, date_diff('month', first_purchase_date,
        if(churn = 1, last_purchase_date, greatest(last_purchase_date, {HISTORY_END})))::INTEGER AS tenure_months
    FROM {CUSTOMERS} JOIN (SELECT customer_id, arg_max(churn, row_id) AS churn FROM purchases
        WHERE churn IS NOT NULL GROUP BY customer_id) USING (customer_id)
    WHERE churn IN (0, 1) AND first_purchase_date IS NOT NULL),
steps AS (
    SELECT age_group, tenure_months, (SELECT count(*) FROM tenures others
            WHERE others.age_group = own.age_group AND others.tenure_months >= own.tenure_months) AS at_risk,
        count(*) FILTER (churn = 1) AS churned
    FROM tenures own GROUP BY age_group, tenure_months)
SELECT *, product(1 - churned / at_risk) OVER (PARTITION BY age_group ORDER BY tenure_months) AS survival FROM steps"""


def repurchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise days since the previous purchase by category, to help choose an inactivity threshold for churn."""
    return lifecycle.repurchase_intervals(read_cleaned_purchases(spark, data_dir))


REPURCHASE_INTERVALS_SQL = f"""
SELECT coalesce(product_category, 'Unknown') AS product_category, count(*) AS repeat_purchases,
    avg(days_since_previous) AS mean_days, quantile_cont(days_since_previous, 0.5) AS median_days,
    quantile_cont(days_since_previous, 0.9) AS p90_days
FROM ({POINT_IN_TIME_FEATURES_SQL}) JOIN purchases USING (row_id) WHERE days_since_previous IS NOT NULL GROUP BY 1"""
