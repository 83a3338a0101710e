"""Numeric column profiling, used to detect export files with anomalous values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.operators.joins import skew_safe_left_join
from tillmark.operators.ordering import with_running_totals
from tillmark.session import store

_COLUMN_KEYS = ("file_id", "column_position")


def numeric_profile(records: DataFrame, column_types: DataFrame) -> DataFrame:
    """Compute counts, min, max, mean and exact median for each numeric column in `column_types`.

    `records` is the output of `typed_records`. Columns with no values get null statistics. The distinct values of all
    columns are ranked in one range-partitioned sort, so neither one huge file nor many files overload a single task.
    """
    cells = records.select("file_id", F.posexplode("cells").alias("place", "cell"))
    numeric_value = F.coalesce(
        "cell.real_value", F.col("cell.integer_value").cast("double")
    ).alias("value")
    numeric_cells = cells.select(
        "file_id", (F.col("place") + 1).alias("column_position"), numeric_value
    ).dropna()
    value_counts = store(
        numeric_cells.groupBy(*_COLUMN_KEYS, "value").count(), "value-counts"
    )
    ranked = with_running_totals(value_counts, [*_COLUMN_KEYS, "value"], ["count"])

    value = F.col("value")
    count = F.col("count")
    running_count = F.col("count_so_far")
    median_positions = ranked.groupBy(*_COLUMN_KEYS).agg(
        F.count("*").alias("distinct_values"),
        ((F.min(running_count - count) + F.max(running_count) - 1) / 2).alias("middle"),
    )
    lower, upper = (
        F.min(F.when(running_count > round_fn("middle"), value))
        for round_fn in (F.floor, F.ceil)
    )
    stats = (
        skew_safe_left_join(
            ranked,
            median_positions,
            *_COLUMN_KEYS,
            weight="distinct_values",
            spread_by="count_so_far"
        )
        .groupBy(*_COLUMN_KEYS)
        .agg(
            F.sum(F.when(value > 0, count)).alias("positive_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            (F.sum(value * count) / F.sum(count)).alias("mean_value"),
            (lower / 2 + upper / 2).alias("median_value"),
        )
    )
    numeric_columns = column_types.where(F.col("inferred_type") != "text").drop(
        "inferred_type"
    )
    return numeric_columns.join(stats, list(_COLUMN_KEYS), "left").fillna(
        {"positive_count": 0}
    )
