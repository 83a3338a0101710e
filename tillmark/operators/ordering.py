"""Distributed computation of exact ranks, running totals and quantiles.

An unpartitioned window, like Spark's exact `percentile`, moves all rows into one task. These operators instead
range-partition by the sort order, process each partition in its own task, and collect only per-partition subtotals
to compute each partition's offset.
"""

from collections import defaultdict
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillmark.functions.arrays import array_literal
from tillmark.session import collect_at_most, create_local_df, materialise

_MAX_SUBTOTALS = 1_000_000

# `monotonically_increasing_id` stores the per-partition row counter in the lower 33 bits and the partition ID above.
_COUNTER_BITS = 33


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 0
) -> DataFrame:
    """Add consecutive row numbers from `start` as `output_col`, sorted by `order_by`, which should have no ties."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    partitioned = materialise(
        sorted_df.withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, _COUNTER_BITS).cast("int")
    sizes = dict(
        collect_at_most(
            partitioned.groupBy(partition_id).count(), _MAX_SUBTOTALS, "ranges"
        )
    )
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=start
    )
    local_index = F.col(output_col).bitwiseAND(2**_COUNTER_BITS - 1)
    return partitioned.withColumn(
        output_col, array_literal(list(offsets), "bigint")[partition_id] + local_index
    )


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    sum_cols: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the inclusive running sum `x_so_far` and the total `x_total` for each non-null column `x` in `sum_cols`.

    Sums follow `order_by`, which should have no ties, within each `by` group. Group keys must be non-null and
    low-cardinality.
    """
    partition_cols = [*by, "_range"]
    partitioned = materialise(
        df.repartitionByRange(*by, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    subtotals = partitioned.groupBy(*partition_cols).agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.withColumns(
            {f"{name}_so_far": F.sum(name).over(running_window) for name in sum_cols}
        )
        .join(F.broadcast(_range_offsets(subtotals, by, sum_cols)), partition_cols)
        .withColumns(
            {
                f"{name}_so_far": F.col(f"{name}_so_far") + F.col(f"{name}_before")
                for name in sum_cols
            }
        )
        .drop("_range", *(f"{name}_before" for name in sum_cols))
    )


def _range_offsets(
    subtotals: DataFrame, by: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    """For each group and partition, sum the group's preceding partitions (`x_before`) and all of them (`x_total`)."""
    sums = defaultdict(lambda: [0] * len(sum_cols))
    offsets = []
    for subtotal in sorted(
        collect_at_most(subtotals, _MAX_SUBTOTALS, "subtotals"),
        key=lambda row: row["_range"],
    ):
        group = tuple(subtotal[name] for name in by)
        offsets.append((group, subtotal["_range"], sums[group]))
        sums[group] = [
            offset + subtotal[name] for offset, name in zip(sums[group], sum_cols)
        ]
    schema = StructType([subtotals.schema[name] for name in (*by, "_range")])
    for suffix in ("before", "total"):
        for name in sum_cols:
            schema.add(f"{name}_{suffix}", subtotals.schema[name].dataType)
    rows = [
        (*group, partition_id, *offset, *sums[group])
        for group, partition_id, offset in offsets
    ]
    return create_local_df(subtotals.sparkSession, rows, schema)


def cumulative_value_counts(df: DataFrame, by: str) -> DataFrame:
    """Return `count`, `count_so_far` and `count_total` for each distinct non-null `value` in each `by` group."""
    counts = df.where(F.col("value").isNotNull()).groupBy(by, "value").count()
    return with_running_totals(counts, ["value"], ["count"], by=[by])


def quantile(share: float) -> Column:
    """Return an aggregate over `cumulative_value_counts` output for the exact quantile, with linear interpolation."""
    position = (F.col("count_total") - 1) * share
    lower = F.min(F.when(F.col("count_so_far") > F.floor(position), F.col("value")))
    upper = F.min(F.when(F.col("count_so_far") > F.ceil(position), F.col("value")))
    return lower + (upper - lower) * F.max(position - F.floor(position))


def with_quantile_bands(
    df: DataFrame, measures: dict[str, Column], num_bands: int
) -> DataFrame:
    """Add a quantile band column for each non-null measure.

    The band is 1 + floor(num_bands * b / n), where b of the n rows have a strictly lower value. The exact lower bound
    of each band is collected and compared with each row, avoiding a skewed join on common values. `df` is read twice.
    """
    measures = {name: measure.cast("double") for name, measure in measures.items()}
    values = df.select(*(measure.alias(name) for name, measure in measures.items()))
    ranked = cumulative_value_counts(
        values.unpivot([], list(measures), "measure", "value"), "measure"
    )
    band = F.expr(f"1 + {num_bands} * (count_so_far - count) div count_total").cast(
        "int"
    )
    lower_bounds = ranked.groupBy("measure", band.alias("band")).agg(
        F.min("value").alias("start")
    )

    band_exprs = {name: F.lit(1) for name in measures}
    for name, band_number, lower_bound in sorted(
        collect_at_most(lower_bounds, num_bands * len(measures), "bands")
    ):
        band_exprs[name] = F.when(measures[name] >= lower_bound, band_number).otherwise(
            band_exprs[name]
        )
    return df.withColumns(band_exprs)
