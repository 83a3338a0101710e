"""A slowly changing customer dimension (SCD Type 2), so dashboards can show customer attributes as of each purchase."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.functions.purchase import age_group
from tillmark.operators.changes import customer_versions, with_version_numbers
from tillmark.operators.cleaning import clean_purchases
from tillmark.schema import CLEAN_COLUMNS
from tillmark.session import store
from tillmark.sources.catalog import Warehouse

VERSIONS_TABLE = "customer_versions"
PURCHASES_TABLE = "versioned_purchases"

TRACKED_ATTRIBUTES = ("age_group", "gender", "churn")


def publish_customer_history(raw: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite the customer versions and cleaned purchases tables, which join on `customer_id` and `version_no`."""
    purchases = clean_purchases(raw).select(
        "row_id", *CLEAN_COLUMNS, age_group(F.col("customer_age"))
    )
    versioned = store(
        with_version_numbers(purchases, TRACKED_ATTRIBUTES), "versioned-purchases"
    )
    warehouse.replace_tables(
        {
            VERSIONS_TABLE: customer_versions(versioned, TRACKED_ATTRIBUTES),
            PURCHASES_TABLE: versioned.drop("age_group"),
        }
    )
