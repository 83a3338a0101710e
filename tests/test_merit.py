"""Evaluation metrics match those computed from MLlib predictions, without building a vector per row."""

import pytest

from tests.test_trees import make_training_set
from tillmark.models.boosting import (
    BoostingParams,
    Churn,
    LifetimeValue,
    truncate_model,
    evaluate_model,
    evaluate_stages,
)


@pytest.mark.parametrize("task", [Churn(), LifetimeValue()])
def test_evaluates_truncated_model_without_feature_vectors(spark, task):
    training_set = make_training_set(spark, task)
    model = truncate_model(spark, training_set.boost(BoostingParams(3, 2)), 2)
    (expected,) = model.transform(training_set.rows).agg(task.merit()).first()
    assert evaluate_model(
        task, model, training_set.rows.drop("features")
    ) == pytest.approx(expected, abs=1e-12)


@pytest.mark.parametrize("task", [Churn(), LifetimeValue()])
def test_evaluates_multiple_tree_counts_in_single_pass(spark, task):
    training_set = make_training_set(spark, task)
    rows_read = spark.sparkContext.accumulator(0)
    model = training_set.boost(BoostingParams(4, 2, 0.3))
    df = training_set.rows.drop("features")
    instrumented_df = df.mapInArrow(
        lambda batches: (rows_read.add(len(batch)) or batch for batch in batches),
        df.schema,
    )
    expected = {
        num_trees: evaluate_model(task, truncate_model(spark, model, num_trees), df)
        for num_trees in (4, 1, 3)
    }
    assert evaluate_stages(task, model, instrumented_df, [4, 1, 3]) == pytest.approx(
        expected, abs=1e-12
    )
    assert rows_read.value == 900
