"""Tests for encodings and models: persistence, unseen levels, training, clustering, and data leakage."""

from datetime import datetime

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.comparing import assert_same_frames
from tests.shops import create_df, make_purchase
from tillmark.models.boosting import (
    BoostingParams,
    Churn,
    LifetimeValue,
    TrainingSet,
    repartition_for_training,
    truncate_model,
)
from tillmark.models.clusters import cluster_customers
from tillmark.models.forecast import forecast_revenue
from tillmark.models.predictor import Predictor, build_labelled_vectors
from tillmark.operators.cleaning import clean_purchases
from tillmark.operators.encoding import Encoding, Scaling, build_features_and_encoding
from tillmark.operators.features import purchase_features
from tillmark.plans.training import predict_unseen_customer_churn, model_path
from tillmark.session import create_local_df
from tillmark.settings import HISTORY_AS_OF
from tillmark.sources.tables import read_table

_SMALL_BOOSTING_PARAMS = BoostingParams(n_estimators=3, max_depth=3)


@pytest.fixture(scope="module")
def raw(spark, data_dir):
    return read_table(spark, data_dir, "purchases")


@pytest.fixture(scope="module")
def simple_shop(spark):
    """One purchase per customer. Customers churn if they are aged 70 or last purchased in 2021."""
    rows = [
        make_purchase(
            n,
            n,
            customer_age=70 if n % 5 == 0 else 30,
            purchase_date=f"{2021 if n % 5 == 1 else 2023}-05-01 00:00:00",
            churn=int(n % 5 < 2),
        )
        for n in range(100)
    ]
    return create_df(spark, "purchases", rows)


def test_scaling_uses_population_stddev(spark):
    df = create_local_df(
        spark,
        [(1, 0.1), (2, 0.1), (3, 0.1), (None, None)],
        "varied long, constant double",
    )
    z_scores = df.select(*Scaling.fit(df, df.columns).z_scores()).collect()
    assert z_scores == [pytest.approx((z, 0)) for z in (-1.224745, 0, 1.224745)] + [
        (None, None)
    ]


def test_unseen_levels_are_counted_or_raise_in_strict_mode(
    spark, simple_shop, tmp_path
):
    build_features_and_encoding(clean_purchases(simple_shop), HISTORY_AS_OF)[1].save(
        spark, str(tmp_path)
    )
    encoding = Encoding.load(spark, str(tmp_path))
    assert encoding.levels == [["Female"], [False], [1]]
    new_rows = [
        make_purchase(1, 1),
        make_purchase(2, 2, gender=None),
        make_purchase(3, 3, returns=2.0, product_category="New"),
    ]
    features_df = purchase_features(
        clean_purchases(create_df(spark, "purchases", new_rows)),
        HISTORY_AS_OF,
        encoding.categories,
    )
    encoded_df = encoding.encode(features_df).select(
        "row_id", "hot_slots", "unseen_levels"
    )
    assert sorted(encoded_df.collect()) == [
        (1, [6, 7, 8], 0),
        (2, [7, 8], 1),
        (3, [6], 2),
    ]
    assert (
        encoding.encode(features_df.where("row_id = 1"), strict=True)
        .first()
        .features.size
        == 9
    )
    with pytest.raises(PySparkException, match="level not seen in fitting"):
        encoding.encode(features_df, strict=True).collect()


def test_learns_rare_predictive_level(spark):
    rows = [
        make_purchase(n, n, gender="Other" if n < 4 else "Female", churn=int(n < 4))
        for n in range(10_000)
    ]
    features_df, encoding = build_features_and_encoding(
        clean_purchases(create_df(spark, "purchases", rows)), HISTORY_AS_OF
    )
    predictor = Predictor.fit(
        Churn(), features_df, encoding, BoostingParams(n_estimators=1, max_depth=5)
    )
    assert predictor.trees.numFeatures == encoding.slot_count
    assert predictor.score(features_df).where("predicted_churn != churn").isEmpty()
    regularised_predictor = Predictor.fit(
        Churn(), features_df, encoding, BoostingParams(n_estimators=1, min_leaf_rows=5)
    )
    assert (
        regularised_predictor.score(features_df)
        .where("predicted_churn != churn")
        .count()
        == 4
    )


@pytest.mark.parametrize("task", [Churn(), LifetimeValue()])
def test_truncated_model_matches_model_fitted_with_fewer_trees(spark, raw, task):
    features_df, encoding = build_features_and_encoding(
        clean_purchases(raw), HISTORY_AS_OF
    )
    training_set = TrainingSet.store(
        task, build_labelled_vectors(task, features_df, encoding), encoding
    )
    small_model, large_model = (
        training_set.boost(BoostingParams(num_trees, max_depth=3, subsample=0.7))
        for num_trees in (2, 4)
    )
    assert small_model.stages[-1].numFeatures == encoding.slot_count
    predictions = [
        model.transform(training_set.rows).drop("features")
        for model in (small_model, truncate_model(spark, large_model, 2), large_model)
    ]
    assert (
        predictions[0].collect() == predictions[1].collect() != predictions[2].collect()
    )


def test_training_partitioning_is_independent_of_core_count(spark, raw, monkeypatch):
    def get_partition_layout(num_cores):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", num_cores)
        return (
            repartition_for_training(raw.repartition(num_cores), 10**7)
            .select("row_id", F.monotonically_increasing_id())
            .collect()
        )

    assert get_partition_layout(2) == get_partition_layout(16)


def test_deep_trees_can_split_on_every_categorical_level(simple_shop):
    rare_level_df = simple_shop.withColumn(
        "gender", F.when(F.col("row_id") == 0, "Other")
    )
    features_df, encoding = build_features_and_encoding(
        clean_purchases(rare_level_df), HISTORY_AS_OF
    )
    predictor = Predictor.fit(
        Churn(), features_df, encoding, BoostingParams(n_estimators=1, max_depth=20)
    )
    assert predictor.trees.numFeatures == encoding.slot_count
    assert predictor.score(features_df).where("predicted_churn != churn").isEmpty()


def test_holdout_labels_do_not_leak_into_churn_probabilities(raw):
    purchases_df = clean_purchases(raw)
    baseline_df = predict_unseen_customer_churn(
        purchases_df, HISTORY_AS_OF, _SMALL_BOOSTING_PARAMS
    ).drop("actual_churn")
    is_holdout = F.col("customer_id").isin(
        [row.customer_id for row in baseline_df.where("is_test").collect()]
    )
    flipped_df = purchases_df.withColumn(
        "churn", F.when(is_holdout, 1 - F.col("churn")).otherwise(F.col("churn"))
    )
    assert_same_frames(
        predict_unseen_customer_churn(
            flipped_df, HISTORY_AS_OF, _SMALL_BOOSTING_PARAMS
        ).drop("actual_churn"),
        baseline_df,
    )


def test_future_holdout_purchases_do_not_leak_into_forecast(raw):
    def run_forecast(df):
        return forecast_revenue(
            df, datetime(2023, 1, 1), datetime(2024, 1, 1), _SMALL_BOOSTING_PARAMS
        ).drop("actual_revenue")

    purchases_df = clean_purchases(raw)
    baseline_df = run_forecast(purchases_df)
    is_holdout = F.col("customer_id").isin(
        [row.customer_id for row in baseline_df.where("is_test").collect()]
    )
    assert_same_frames(
        run_forecast(
            purchases_df.where(~is_holdout | (F.year("purchase_date") < 2023))
        ),
        baseline_df,
    )


@pytest.mark.parametrize("kinds", [0, 1, 3, 5])
def test_few_distinct_customer_profiles_get_separate_clusters(spark, kinds):
    amounts = [1.0] * 500 * bool(kinds) + [10.0**exponent for exponent in range(kinds)]
    rows = [
        make_purchase(n, n, total_purchase_amount=amount)
        for n, amount in enumerate(amounts)
    ]
    clustered_pdf = cluster_customers(
        clean_purchases(create_df(spark, "purchases", rows)), HISTORY_AS_OF
    ).toPandas()
    assert len(clustered_pdf) == len(rows)
    assert (
        clustered_pdf.cluster_id.nunique()
        == len(np.unique(clustered_pdf[["z_value", "cluster_id"]], axis=0))
        == kinds
    )


def test_scores_unseen_customers_without_storing_balanced_rows_twice(
    simple_shop, monkeypatch
):
    monkeypatch.delattr(TrainingSet, "store")
    predictions_df = predict_unseen_customer_churn(
        clean_purchases(simple_shop), HISTORY_AS_OF, BoostingParams(1, 2)
    )
    holdout_rows = predictions_df.where("is_test").collect()
    assert len(holdout_rows) == 30 and all(
        (row.churn_probability > 0.5) == row.actual_churn for row in holdout_rows
    )
