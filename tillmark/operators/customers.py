"""Aggregate purchases by customer and join the results back to purchases."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.functions import measures
from tillmark.functions.arrays import array_literal
from tillmark.operators.joins import skew_safe_left_join
from tillmark.schema import CLEAN_COLUMNS
from tillmark.session import collect_at_most
from tillmark.settings import CLV_FREQUENCY, CLV_LIFESPAN


def drop_null_customers(purchases: DataFrame) -> DataFrame:
    """Drop purchases with a null `customer_id`."""
    return purchases.where(F.col("customer_id").isNotNull())


def aggregate_by_customer(purchases: DataFrame, *aggregates: Column) -> DataFrame:
    """Return one row of aggregates per customer. Partial aggregation handles skew from high-volume customers."""
    return drop_null_customers(purchases).groupBy("customer_id").agg(*aggregates)


def with_customer_measures(purchases: DataFrame, *aggregates: Column) -> DataFrame:
    """Add customer-level aggregates to each purchase. They are null where `customer_id` is null."""
    profiles = aggregate_by_customer(
        purchases, F.count("*").alias("_rows"), *aggregates
    )
    salt_col = "row_id" if "row_id" in purchases.columns else None
    return skew_safe_left_join(
        purchases, profiles, "customer_id", weight="_rows", spread_by=salt_col
    ).drop("_rows")


def with_lifetime_value(
    purchases: DataFrame,
    frequency: float = CLV_FREQUENCY,
    lifespan: float = CLV_LIFESPAN,
) -> DataFrame:
    """Add `customer_lifetime_value` to every purchase."""
    return with_customer_measures(
        purchases, measures.lifetime_value(frequency, lifespan)
    )


def get_first_purchases(
    purchases: DataFrame, columns: Sequence[str] = CLEAN_COLUMNS
) -> DataFrame:
    """Each customer's first booked row, with their lifetime value. Rows without a customer give one row too."""
    first_values = [
        measures.first_by_row_id(name) for name in columns if name != "customer_id"
    ]
    lifetime_value = F.when(F.col("customer_id").isNotNull(), measures.lifetime_value())
    first_purchases = purchases.groupBy("customer_id").agg(
        F.min("row_id").alias("row_id"),
        *first_values,
        lifetime_value.alias("customer_lifetime_value"),
    )
    return first_purchases.select("row_id", *columns, "customer_lifetime_value")


def collect_categories(purchases: DataFrame) -> list[str]:
    """Collect the distinct categories bought by non-null customers, sorted by code point.

    Each becomes a column or model input, so Spark's limit on pivot values applies.
    """
    categories_df = (
        drop_null_customers(purchases).select("product_category").dropna().distinct()
    )
    limit = int(purchases.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    return sorted(
        category
        for (category,) in collect_at_most(categories_df, limit, "product categories")
    )


def category_crosstab(purchases: DataFrame) -> DataFrame:
    """Pivot purchase counts to one column per category, with one row per customer who has a categorised purchase.

    Category names may differ only in case or contain any character, so the columns are numbered and the name is
    stored in the column comment.
    """
    categories = collect_categories(purchases)
    counts_df = aggregate_by_customer(
        purchases.dropna(subset="product_category"),
        measures.category_counts(categories),
    )
    columns = [
        F.col("category_counts")[index].alias(
            f"category_{index}", metadata={"comment": category}
        )
        for index, category in enumerate(categories)
    ]
    return counts_df.select("customer_id", *columns)


def unpivot_crosstab(crosstab: DataFrame) -> DataFrame:
    """Unpivot `category_crosstab` output to one row per customer and category."""
    fields = crosstab.drop("customer_id").schema.fields
    counts = F.array(*(field.name for field in fields)).cast("array<bigint>")
    categories = array_literal(
        [field.metadata["comment"] for field in fields], "string"
    )
    exploded_df = crosstab.select(
        "customer_id", F.posexplode(counts).alias("category_index", "purchase_count")
    )
    category = categories[F.col("category_index")].alias("product_category")
    return exploded_df.select(
        "customer_id", category, "category_index", "purchase_count"
    )
