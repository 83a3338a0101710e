"""Tests for publishing customer version history (SCD Type 2), using a small synthetic dataset."""

import pytest
from tests.shops import create_df, make_purchase, write_dataset
from tillmark.cli import main
from tillmark.plans.dimensions import PURCHASES_TABLE, VERSIONS_TABLE
from tillmark.sources.tables import table_path
from tillmark.sources.versions import read_parquet


def test_publish_history_is_idempotent(spark, tmp_path):
    rows = [
        make_purchase(1, 1),
        make_purchase(2, 1, customer_age=34, returns=1.0),
        make_purchase(4, 1, gender=None),
        make_purchase(7, 1),
    ]
    data_dir = write_dataset(
        tmp_path, {"purchases": [*reversed(rows), make_purchase(5, None)]}
    )
    options = [
        f"--purchases={table_path(data_dir, 'purchases')}",
        f"--tables={tmp_path}/tables",
        "--database=history",
    ]
    for _ in range(2):
        main(["publish-history", *options])
    assert sorted(spark.table(f"history.{VERSIONS_TABLE}").collect()) == [
        (1, 1, "25-34", "Female", 0, 1, 4, False, 2, 39.0),
        (1, 2, "25-34", None, 0, 4, 7, False, 1, 20.0),
        (1, 3, "25-34", "Female", 0, 7, None, True, 1, 20.0),
    ]
    purchases_df = spark.table(f"history.{PURCHASES_TABLE}")
    assert sorted(purchases_df.select("row_id", "version_no").collect()) == [
        (1, 1),
        (2, 1),
        (4, 2),
        (5, None),
        (7, 3),
    ]
    assert "customer_name" not in purchases_df.columns
