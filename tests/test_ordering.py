"""Ranks, running totals and point-in-time features are exact across many range partitions."""

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_tables, run_sql
from tests.shops import make_purchase, write_dataset
from tillmark.operators.batching import split_into_batches
from tillmark.operators.joins import HEAVY_ROWS
from tillmark.operators.ordering import (
    with_row_number,
    quantile,
    cumulative_value_counts,
    with_running_totals,
    with_quantile_bands,
)
from tillmark.queries.features import POINT_IN_TIME_FEATURES_SQL, point_in_time_features

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture
def rows(spark):
    """Values in three groups of unequal size; a third of the rows share one value."""
    value_expr = "if(id % 3 = 0, 5.0d, pmod(xxhash64(id), 1000) / 8)"
    return spark.range(0, 5000, 1, 7).selectExpr(
        "id", "string(least(id % 7, 2)) as part", f"{value_expr} as value"
    )


def test_rows_are_numbered_without_gaps(rows):
    numbered_pdf = with_row_number(
        rows, [F.desc("value"), "id"], "place", start=1
    ).toPandas()
    assert list(
        numbered_pdf.sort_values(["value", "id"], ascending=[False, True]).place
    ) == list(range(1, 5001))


@pytest.mark.parametrize("by", [[], ["part"]])
def test_running_totals(rows, by):
    totals_pdf = (
        with_running_totals(rows, ["id"], ["value"], by).toPandas().sort_values("id")
    )
    groups = totals_pdf.groupby(by or np.zeros(len(totals_pdf))).value
    assert (totals_pdf.value_so_far == groups.cumsum()).all() and (
        totals_pdf.value_total == groups.transform("sum")
    ).all()


def test_quantiles_interpolate(rows):
    probabilities = [0, 0.25, 0.5, 0.777, 1]
    values_pdf = rows.toPandas()
    for group_key, *actual in (
        cumulative_value_counts(rows, "part")
        .groupBy("part")
        .agg(*map(quantile, probabilities))
        .collect()
    ):
        assert actual == pytest.approx(
            np.quantile(values_pdf.value[values_pdf.part == group_key], probabilities)
        )


def test_ties_share_a_quantile_band(rows):
    banded_pdf = with_quantile_bands(
        rows, {"up": F.col("value"), "down": -F.col("id")}, 10
    ).toPandas()
    for name, measure in (("up", banded_pdf.value), ("down", -banded_pdf.id)):
        assert (
            banded_pdf[name]
            == 1 + 10 * (measure.rank(method="min") - 1) // len(banded_pdf)
        ).all()
    assert banded_pdf.up.nunique() < 10


@pytest.mark.parametrize("count", [1, 2, 5])
def test_batches_are_ordered_and_contain_each_row_once(rows, count):
    batches = [
        batch.toPandas() for batch in split_into_batches(rows, F.col("value"), count)
    ]
    assert sorted(pd.concat(batches).id) == list(range(5000))
    assert pd.concat(
        batch.value.sort_values() for batch in batches
    ).is_monotonic_increasing


def test_point_in_time_features_with_skewed_customer_and_tied_timestamps(
    spark, tmp_path
):
    rng = np.random.default_rng(1)
    start = datetime(1969, 12, 20)
    purchases = [
        make_purchase(
            row_id,
            int(rng.choice([1, 1, 2, 3 + row_id % 50])),
            purchase_date=str(
                start + timedelta(hours=int(rng.integers(200)) * 7 * (row_id % 2))
            ),
            product_category=[None, "Books", "Home"][row_id % 2 * rng.integers(3)],
            total_purchase_amount=int(rng.integers(-500, 9000)) / 100,
        )
        for row_id in range(6 * HEAVY_ROWS)
    ]
    data_dir = write_dataset(tmp_path, {"purchases": purchases})
    assert_same_tables(
        point_in_time_features(spark, data_dir).toArrow(),
        run_sql(POINT_IN_TIME_FEATURES_SQL, data_dir),
    )
