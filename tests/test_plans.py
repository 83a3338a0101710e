"""Physical plans prune columns, push down filters and minimise shuffles, so queries scale to large inputs."""

import re

import pytest
from tillmark.queries.index import get_all_queries

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    def explain(name: str, run: bool = False) -> str:
        result_df = get_all_queries()[name](spark, data_dir)
        if run:
            result_df.collect()
        result_df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_lifetime_value_reads_three_columns(plan_of):
    (read_schema,) = re.findall(r"ReadSchema: (.*)", plan_of("customer_clv"))
    assert (
        read_schema
        == "struct<customer_id:bigint,total_purchase_amount:double,returns:double>"
    )


def test_conversion_filter_is_pushed_down(plan_of):
    assert "GreaterThan(total_purchase_amount,0.0)" in plan_of("filter_conversions")


def test_customer_features_prunes_name_column(plan_of):
    assert "customer_name" not in plan_of("customer_features")


def test_top_customers_applies_partial_limit_before_shuffle(plan_of):
    assert re.search(
        r"row_number\(\), 5, Partial", plan_of("top_customers_by_age_group")
    )


def test_feature_joins_reuse_customer_aggregate_exchange(plan_of):
    assert "ReusedExchange" in plan_of("customer_features", run=True)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [("clean_transactions", 0), ("train_test_split", 0), ("first_row_per_customer", 1)],
)
def test_number_of_shuffles(plan_of, name, shuffles):
    assert len(re.findall(r"(?m)^\(\d+\) Exchange", plan_of(name))) == shuffles
