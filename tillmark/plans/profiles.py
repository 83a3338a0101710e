"""Customer profiles, updated incrementally from batches of new purchases."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.functions import measures
from tillmark.functions.dates import timestamp_literal, whole_days_between
from tillmark.operators.cleaning import clean_purchases
from tillmark.operators.customers import aggregate_by_customer, drop_null_customers
from tillmark.sources.growing import AppendTable, KeyedTable

_JOURNAL_COLUMNS = ("row_id", "customer_id", "purchase_date", "product_category")


def _to_partial_aggregates(purchases: DataFrame) -> DataFrame:
    """Convert each purchase with a non-null customer ID to a partial aggregate with a count of one."""
    return drop_null_customers(purchases).select(
        "customer_id",
        "product_category",
        F.lit(1).alias("purchases"),
        F.isnotnull("purchase_date").cast("int").alias("dated"),
        "purchase_date",
    )


def _merge_into_profiles(partials_df: DataFrame) -> DataFrame:
    """Merge partial aggregates into an array per customer, with one entry per category, sorted by category."""
    agg_df = partials_df.groupBy("customer_id", "product_category").agg(
        F.sum("purchases").alias("purchases"),
        F.sum("dated").alias("dated"),
        measures.last_purchase_date().alias("purchase_date"),
    )
    return aggregate_by_customer(
        agg_df,
        F.sort_array(F.collect_list(F.struct(*agg_df.columns[1:]))).alias("tallies"),
    )


class ProfileTable:
    """Frequency, recency and category counts per customer, with purchases deduplicated by `row_id`.

    New rows are appended to a write-ahead journal, and each batch is then merged using its journal version. Replaying
    a batch is idempotent because its IDs are already recorded, and the next write completes an interrupted batch.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.journal = AppendTable(spark, f"{root}/journal")
        self.counted = KeyedTable(spark, f"{root}/counted", "row_id")
        self.profiles = KeyedTable(spark, f"{root}/profiles", "customer_id")

    def create(self, raw_df: DataFrame) -> None:
        """Create the table from raw purchases if it does not exist. Row IDs must be unique."""
        self.journal.append(clean_purchases(raw_df).select(*_JOURNAL_COLUMNS), 0)
        self._catch_up()

    def fold_in(self, raw_df: DataFrame) -> None:
        """Merge raw purchases into the profiles, skipping row IDs that have already been processed."""
        batch_df = (
            clean_purchases(raw_df).select(*_JOURNAL_COLUMNS).dropDuplicates(["row_id"])
        )
        self._catch_up()
        self.journal.append(self.counted.unseen(batch_df))
        self._catch_up()

    def _catch_up(self) -> None:
        batch_paths = self.journal.versions.complete()
        for version in range(self.counted.versions.next_number(), len(batch_paths)):
            self.counted.upsert(
                self.spark.read.parquet(batch_paths[version]).select("row_id"), version
            )
        for version in range(self.profiles.versions.next_number(), len(batch_paths)):
            partials_df = _to_partial_aggregates(
                self.spark.read.parquet(batch_paths[version])
            )
            if version:
                existing_df = self.profiles.matching(partials_df)
                partials_df = partials_df.unionByName(
                    existing_df.select("customer_id", F.inline("tallies"))
                )
            self.profiles.upsert(_merge_into_profiles(partials_df), version)

    def read(self, as_of: datetime) -> DataFrame:
        """Return all customer profiles, with recency relative to `as_of`."""
        last_purchase = F.array_max("tallies.purchase_date")
        categorised = F.filter("tallies", lambda x: x["product_category"].isNotNull())
        frequency = F.aggregate(
            "tallies.dated", F.lit(0).cast("bigint"), lambda acc, x: acc + x
        )
        return self.profiles.read().select(
            "customer_id",
            frequency.alias("purchase_frequency"),
            last_purchase.alias("last_purchase_date"),
            whole_days_between(last_purchase, timestamp_literal(as_of)).alias(
                "days_since_last_purchase"
            ),
            categorised["product_category"].alias("categories"),
            categorised["purchases"].alias("category_counts"),
        )
