"""Queries that load, audit and read the reporting tables. Each query publishes to its own scratch database."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.operators.predictions import expand_pairs
from tillmark.plans import publishing
from tillmark.plans.dimensions import VERSIONS_TABLE, publish_customer_history
from tillmark.plans.preparation import prepared_rows
from tillmark.plans.publishing import METRICS_TABLE, PREDICTIONS_TABLE
from tillmark.queries.common import (
    AGE_GROUP,
    CUSTOMERS,
    NET_REVENUE,
    metrics_sql,
    read_raw_purchases,
)
from tillmark.queries.evaluation import (
    COMBINE_PREDICTIONS_SQL,
    PREDICTION_PAIRS,
    combine_predictions,
)
from tillmark.queries.exports import csv_round_trip_sql, export_prepared
from tillmark.schema import METRICS_COLUMNS, PREDICTION_COLUMNS, PREPARED_COLUMNS
from tillmark.session import run_concurrently, materialise, scratch_folder
from tillmark.sources import files
from tillmark.sources.catalog import Warehouse, staging_table
from tillmark.sources.csv_files import read_csv, write_csv
from tillmark.sources.tables import read_table, table_path


def purchase_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned purchase with its customer's lifetime value and its age group, straight from the history."""
    return publishing.metrics_rows(prepared_rows(read_raw_purchases(spark, data_dir)))


PURCHASE_METRICS_SQL = f"SELECT * EXCLUDE (row_id) FROM {metrics_sql()}"


def _export_prediction_pairs(spark: SparkSession, data_dir: str) -> str:
    return write_csv(
        expand_pairs(combine_predictions(spark, data_dir)),
        scratch_folder(spark, "predictions"),
    )


def load_metrics_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the prepared purchases to CSV, load them into the metrics table, and return the table."""
    warehouse = Warehouse.scratch(spark)
    publishing.publish(warehouse, prepared_csv=export_prepared(spark, data_dir))
    return warehouse.table(METRICS_TABLE)


LOAD_METRICS_TABLE_SQL = csv_round_trip_sql(metrics_sql(), METRICS_COLUMNS)


def load_predictions_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the logged predictions to CSV with one row per pair, then load and return the predictions table."""
    warehouse = Warehouse.scratch(spark)
    publishing.publish(
        warehouse, predictions_csv=_export_prediction_pairs(spark, data_dir)
    )
    return warehouse.table(PREDICTIONS_TABLE)


LOAD_PREDICTIONS_TABLE_SQL = f"FROM {PREDICTION_PAIRS}"


def publish_reporting_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh both reporting tables from CSV in one run, and return row and null counts per column."""
    warehouse = Warehouse.scratch(spark)
    csv_paths = run_concurrently(
        spark,
        lambda: export_prepared(spark, data_dir),
        lambda: _export_prediction_pairs(spark, data_dir),
    )
    publishing.publish(warehouse, *csv_paths)
    return publishing.audit(warehouse)


def _audit_sql(table: str, source: str, columns: tuple[str, ...]) -> str:
    null_counts_sql = ", ".join(f"count(*) - count({name})" for name in columns)
    return f"""SELECT '{table}' AS table_name, unnest({list(columns)}) AS column_name,
        unnest(generate_series(1, {len(columns)}))::INTEGER AS column_position, count(*) AS row_count,
        unnest([{null_counts_sql}]) AS null_count FROM ({source})"""


PUBLISH_REPORTING_TABLES_SQL = f"""{_audit_sql(METRICS_TABLE, LOAD_METRICS_TABLE_SQL, METRICS_COLUMNS)}
UNION ALL {_audit_sql(PREDICTIONS_TABLE, LOAD_PREDICTIONS_TABLE_SQL, PREDICTION_COLUMNS)}"""

_CONTROL_TOTALS = """SELECT product_category, count(*) AS row_count, sum(total_purchase_amount) AS total_purchase
    FROM {} GROUP BY product_category"""


def csv_stage_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the prepared CSV as a SQL table and return control totals per category for pre-load validation."""
    with staging_table(
        read_csv(spark, export_prepared(spark, data_dir), PREPARED_COLUMNS), "metrics"
    ) as table_name:
        return spark.sql(_CONTROL_TOTALS.format(table_name))


CSV_STAGE_TABLE_SQL = _CONTROL_TOTALS.format(f"({LOAD_METRICS_TABLE_SQL})")


def table_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create, load and return the typed predictions table with pair counts, without an intermediate CSV export."""
    warehouse = Warehouse.scratch(spark)
    warehouse.replace_tables({PREDICTIONS_TABLE: combine_predictions(spark, data_dir)})
    return warehouse.table(PREDICTIONS_TABLE)


TABLE_CREATE_SQL = COMBINE_PREDICTIONS_SQL


def table_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop and reload an existing predictions table, then audit it to show that no rows were duplicated."""
    warehouse = Warehouse.scratch(spark)
    tables = {PREDICTIONS_TABLE: materialise(combine_predictions(spark, data_dir))}
    warehouse.replace_tables(tables)
    warehouse.replace_tables(tables)
    return publishing.audit(warehouse, (PREDICTIONS_TABLE,))


TABLE_DROP_SQL = _audit_sql(
    PREDICTIONS_TABLE, COMBINE_PREDICTIONS_SQL, (*PREDICTION_COLUMNS, "pair_count")
)


def _publish_bucketed_metrics(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    buckets = publishing.customer_buckets(
        files.size_in_bytes(spark, table_path(data_dir, "purchases"))
    )
    warehouse.replace_tables(
        {METRICS_TABLE: purchase_metrics(spark, data_dir)}, buckets
    )
    return warehouse


def customer_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer service desk lookup requests from a metrics table bucketed by customer for fast access."""
    return publishing.answer_lookups(
        _publish_bucketed_metrics(spark, data_dir),
        read_table(spark, data_dir, "lookup_requests"),
    )


CUSTOMER_LOOKUP_SQL = f"""
SELECT request_id, customer_id, coalesce(row_count, 0) AS row_count, first_purchase_date, last_purchase_date,
    customer_lifetime_value FROM lookup_requests LEFT JOIN {CUSTOMERS} USING (customer_id)"""


def customer_bucketed_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows in the bucketed metrics table for the customers requested by the service desk."""
    requests = read_table(spark, data_dir, "lookup_requests")
    return publishing.requested_rows(
        _publish_bucketed_metrics(spark, data_dir), requests
    )


CUSTOMER_BUCKETED_LOOKUP_SQL = (
    f"FROM ({PURCHASE_METRICS_SQL}) SEMI JOIN lookup_requests USING (customer_id)"
)


def customer_dimension_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish SCD Type 2 history of customer age group, gender and churn, linking each purchase to its version."""
    warehouse = Warehouse.scratch(spark)
    publish_customer_history(read_raw_purchases(spark, data_dir), warehouse)
    return warehouse.table(VERSIONS_TABLE)


CUSTOMER_DIMENSION_HISTORY_SQL = f"""
WITH described AS (SELECT *, {AGE_GROUP} AS age_group FROM purchases WHERE customer_id IS NOT NULL),
compared AS (
    SELECT *, age_group IS DISTINCT FROM lag(age_group) OVER booked OR gender IS DISTINCT FROM lag(gender) OVER booked
        OR churn IS DISTINCT FROM lag(churn) OVER booked AS changed
    FROM described WINDOW booked AS (PARTITION BY customer_id ORDER BY row_id)),
versioned AS (
    SELECT *, count(*) FILTER (changed) OVER (PARTITION BY customer_id ORDER BY row_id) AS version_no FROM compared)
SELECT customer_id, version_no, age_group, gender, churn, min(row_id) AS valid_from_row,
    lead(min(row_id)) OVER in_turn AS valid_to_row, lead(version_no) OVER in_turn IS NULL AS is_current,
    count(*) AS row_count, round({NET_REVENUE}, 2) AS net_revenue
FROM versioned GROUP BY customer_id, version_no, age_group, gender, churn
WINDOW in_turn AS (PARTITION BY customer_id ORDER BY version_no)"""
