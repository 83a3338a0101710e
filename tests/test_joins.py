"""Skew-safe joins match plain joins and distribute hot keys across all tasks."""

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_frames
from tillmark.operators import joins
from tillmark.operators.customers import with_lifetime_value
from tillmark.session import create_local_df

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

_NUM_ROWS = 30_000


@pytest.fixture
def rows(spark):
    """Skewed rows: a third have key 7, a sixth key 8, a sixth a null key, and the rest low-frequency keys."""
    key_expr = "case when id % 3 = 0 then 7 when id % 6 = 1 then 8 when id % 6 = 2 then null else id div 10 end"
    return spark.range(0, _NUM_ROWS, 1, 40).selectExpr(
        "id as row_id",
        f"{key_expr} as customer_id",
        "double(id % 5) as total_purchase_amount",
        "0d as returns",
    )


@pytest.fixture
def table(spark):
    keys_df = (
        spark.range(2000).where("id != 8").selectExpr("nullif(id, 0) as customer_id")
    )
    return keys_df.withColumn(
        "note",
        F.expr(
            "if(customer_id % 5 = 0, null, concat('note ', ifnull(customer_id, -1)))"
        ),
    )


def max_partition_size(df) -> int:
    return max(
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    )


@pytest.mark.parametrize("spread_by", ["row_id", None])
def test_skew_safe_join_matches_left_join_with_balanced_partitions(
    rows, table, spread_by
):
    joined_df = joins.skew_safe_left_join(
        rows, table, "customer_id", spread_by=spread_by
    )
    expected_df = rows.join(table, "customer_id", "left").select(*joined_df.columns)
    assert_same_frames(joined_df, expected_df)
    assert (
        max_partition_size(joined_df) < _NUM_ROWS / 4 < max_partition_size(expected_df)
    )


def test_heavy_keys_over_broadcast_limit_are_still_joined(rows, table, monkeypatch):
    expected_df = joins.skew_safe_left_join(rows, table, "customer_id")
    monkeypatch.setattr(joins, "HEAVY_ROWS", 2)
    monkeypatch.setattr(joins, "MAX_HEAVY_KEYS", 5)
    assert joins.find_heavy_keys(rows, "customer_id").count() == 5
    assert_same_frames(
        joins.skew_safe_left_join(rows, table, "customer_id"), expected_df
    )


def test_salted_null_keys_never_match(spark):
    df = spark.range(3).selectExpr("id as row_id", "bigint(null) as customer_id")
    lookup_df = spark.range(3).selectExpr("xxhash64(id) as customer_id", "id as value")
    assert (
        joins.skew_safe_left_join(df, lookup_df, "customer_id", spread_by="row_id")
        .select("value")
        .collect()
        == [(None,)] * 3
    )


def test_with_lifetime_value_avoids_partition_skew(rows):
    assert max_partition_size(with_lifetime_value(rows)) < _NUM_ROWS / 6


@pytest.mark.parametrize("bound", [0, joins.MAX_BROADCAST_KEYS])
def test_semi_and_anti_joins_above_and_below_broadcast_threshold(
    rows, table, monkeypatch, bound
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", bound)
    expected_df = rows.join(table, "customer_id", "left_semi").select(*rows.columns)
    assert_same_frames(joins.matching(rows, table, "customer_id"), expected_df)
    existing_df = rows.where("row_id < 9000")
    assert_same_frames(
        joins.unseen(table, existing_df, "customer_id"),
        table.join(existing_df, "customer_id", "left_anti"),
    )


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("most_broadcast", [0, 7, 100])
def test_without_drops_exactly_the_batch_keys(spark, monkeypatch, most_broadcast):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", most_broadcast)
    dropped_keys = [-(2**63), -65, -1, 0, 0, 31, 32, 63, 64, 2**63 - 1]
    retained_keys = [None, 1 - 2**63, -64, -2, 1, 1, 33, 62, 65, 127, 2**63 - 2]
    target_df, batch_df = (
        create_local_df(spark, zip(keys), "id bigint")
        for keys in (dropped_keys + retained_keys, [*dropped_keys, None])
    )
    assert [
        row.id
        for row in joins.without(target_df, batch_df, "id").orderBy("id").collect()
    ] == retained_keys
