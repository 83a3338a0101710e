"""Joins for skewed data, where one key, such as a shared guest account, holds a large share of the rows."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.session import collect_at_most, materialise

# Minimum row count for a heavy (skewed) key. Only the most frequent are handled separately, to bound the broadcast
# size; any other key then holds under 1/10,000 of the rows and goes through the regular join.
HEAVY_ROWS = 1_000
MAX_HEAVY_KEYS = 10_000

# Maximum number of bigint keys to broadcast.
MAX_BROADCAST_KEYS = 2_000_000

_RANGE_BITS = 4


def select_heavy_keys(
    key_counts: DataFrame, weight: str, keys: Iterable[str]
) -> DataFrame:
    """Select up to `MAX_HEAVY_KEYS` of the most frequent heavy keys, given each key's row count in column `weight`."""
    return (
        key_counts.where(F.col(weight) >= HEAVY_ROWS)
        .orderBy(F.desc(weight), *keys)
        .limit(MAX_HEAVY_KEYS)
    )


def find_heavy_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Return up to `MAX_HEAVY_KEYS` of the most frequent heavy keys, ignoring rows whose first key is null."""
    key_counts = rows.where(F.col(keys[0]).isNotNull()).groupBy(*keys).count()
    return select_heavy_keys(key_counts, "count", keys).select(*keys)


def is_heavy_key(rows: DataFrame, key: str) -> Column:
    """Return a predicate for rows whose key is null or found by `find_heavy_keys`. It never evaluates to null."""
    heavy_keys = [
        value
        for (value,) in collect_at_most(
            find_heavy_keys(rows, key), MAX_HEAVY_KEYS, "heavy keys"
        )
    ]
    return F.isnull(key) | F.col(key).isin(heavy_keys)


def skew_safe_left_join(
    rows: DataFrame,
    lookup: DataFrame,
    *keys: str,
    weight: str | None = None,
    spread_by: str | None = None,
) -> DataFrame:
    """Left-join `rows` to a `lookup` table with one row per key, without sending a heavy key to a single task.

    Heavy keys are resolved with a bounded broadcast join. Rows with heavy or null keys then pass through the main
    join under a salted key. Spark's own skew join handling does not apply when the lookup table is a freshly
    computed aggregate, which is the usual case here.

    The first key must be a bigint and never matches when null; the remaining keys use null-safe equality. `weight`
    names a column of `lookup` with each key's row count, which avoids recounting. `spread_by` names a unique column
    of `rows` to salt by; the default is the input partition ID, which is also stable across task retries.
    """
    first_key, *other_keys = keys
    value_cols = [name for name in lookup.columns if name not in keys]
    aliases = {key: f"_table_{key}" for key in keys}
    entries = lookup.select(
        *(F.col(key).alias(aliases[key]) for key in keys),
        F.struct(*value_cols).alias("_entry"),
    )
    null_safe_conditions = [
        F.col(key).eqNullSafe(F.col(aliases[key])) for key in other_keys
    ]
    join_conditions = [
        F.col(first_key) == F.col(aliases[first_key]),
        *null_safe_conditions,
    ]

    if weight:
        heavy_entries = select_heavy_keys(entries, f"_entry.{weight}", aliases.values())
    else:
        heavy_keys = find_heavy_keys(rows, *keys)
        matched_entries = entries.join(
            F.broadcast(heavy_keys), join_conditions, "left_semi"
        )
        heavy_entries = heavy_keys.join(
            F.broadcast(matched_entries), join_conditions, "left"
        ).select(*keys, "_entry")
    broadcast_joined = rows.join(
        F.broadcast(heavy_entries.toDF(*aliases.values(), "_heavy_entry")),
        join_conditions,
        "left",
    )

    is_light = F.isnotnull(first_key) & F.isnull(aliases[first_key])
    salted_key = F.when(is_light, F.col(first_key)).otherwise(
        F.xxhash64(spread_by or F.spark_partition_id())
    )
    salted = broadcast_joined.select(
        *rows.columns,
        "_heavy_entry",
        is_light.alias("_is_light"),
        salted_key.alias("_probe"),
    )
    joined = salted.join(
        entries,
        [F.col("_probe") == F.col(aliases[first_key]), *null_safe_conditions],
        "left",
    )
    entry = F.when(F.col("_is_light"), F.col("_entry")).otherwise(F.col("_heavy_entry"))
    return joined.select(
        *rows.columns, *(entry[name].alias(name) for name in value_cols)
    )


def _build_key_range_filter(batch_keys: DataFrame, key: str, key_span: int) -> str:
    """Build a SQL predicate covering `batch_keys` with a few tight ranges, so an outlier does not widen the others."""
    bucket = F.shiftright(key, max(key_span.bit_length() - _RANGE_BITS, 0))
    ranges = collect_at_most(
        batch_keys.groupBy(bucket).agg(F.min(key), F.max(key)),
        2**_RANGE_BITS + 1,
        "ranges of keys",
    )
    return " OR ".join(
        f"{key} >= {low}L AND {key} <= {high}L" for _, low, high in sorted(ranges)
    )


def matching(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Semi-join a large `table` to `batch` on a bigint key.

    A range filter prunes the scan to the batch's key ranges. Small key sets are broadcast to avoid shuffling `table`.
    """
    batch_keys = materialise(batch.select(key).dropna().distinct())
    key_count, min_key, max_key = batch_keys.agg(
        F.count("*"), F.min(key), F.max(key)
    ).first()
    pruned = table.where(
        _build_key_range_filter(batch_keys, key, max_key - min_key)
        if key_count
        else "false"
    )
    if key_count <= MAX_BROADCAST_KEYS:
        return pruned.join(F.broadcast(batch_keys), key, "left_semi").select(
            *table.columns
        )
    return (
        skew_safe_left_join(pruned, batch_keys.withColumn("_wanted", F.lit(True)), key)
        .where("_wanted")
        .drop("_wanted")
    )


def without(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Anti-join a large `table` against a materialised `batch` on an integer key.

    Adjacent keys are packed into 64-bit masks. If the masks are few enough to broadcast, `table` is not shuffled.
    """
    bigint_key = F.col(key).cast("bigint")
    word_index = F.shiftright(bigint_key, 6)
    key_bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), bigint_key.bitwiseAND(63).cast("int")
    )
    masks = batch.groupBy(word_index.alias("_word")).agg(
        F.bit_or(key_bit).alias("_mask")
    )
    if batch.count() <= MAX_BROADCAST_KEYS or masks.count() <= MAX_BROADCAST_KEYS:
        masks = F.broadcast(masks)
    return table.join(
        masks,
        [word_index == F.col("_word"), F.col("_mask").bitwiseAND(key_bit) != 0],
        "left_anti",
    )


def unseen(batch: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """Return the rows of `batch` whose key is not in the large table `existing`. Keys in `batch` must be unique."""
    return batch.join(matching(existing.select(key), batch, key), key, "left_anti")
