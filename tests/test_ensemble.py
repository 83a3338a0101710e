"""Tests that batch scoring matches MLlib without creating a vector object per row."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array

from tests.test_trees import outputs, make_training_set
from tillmark.models import ensemble
from tillmark.models.boosting import BoostingParams, Churn, LifetimeValue
from tillmark.models.predictor import Predictor


def batch_predictions(task, model: PipelineModel, df) -> list[float]:
    output_col, *_ = task.outputs()
    scored_df = Predictor(task, None, model).score_vectors(df)
    return [
        value for _, value in sorted(scored_df.select("row_id", output_col).collect())
    ]


@pytest.mark.parametrize(
    ("task", "depth"), [(Churn(), 7), (LifetimeValue(False), 3), (LifetimeValue(), 0)]
)
def test_batch_scores_match_mllib(spark, monkeypatch, task, depth):
    training = make_training_set(spark, task)
    model = training.boost(BoostingParams(2, depth))
    expected = outputs(model, training)
    monkeypatch.delattr(Transformer, "transform")
    monkeypatch.setattr(ensemble, "_CELLS_AT_ONCE", 400)
    assert batch_predictions(task, model, training.rows) == pytest.approx(
        expected, abs=1e-12
    )


def test_sparse_and_dense_vector_only_inputs_produce_same_scores(spark):
    training = make_training_set(spark, Churn())
    model = training.boost(BoostingParams(2, 3))
    expected = outputs(model, training)
    sparse_df = training.rows.select("row_id", "features")
    for df in (
        sparse_df,
        sparse_df.withColumn(
            "features", array_to_vector(vector_to_array(sparse_df.features))
        ),
    ):
        assert batch_predictions(Churn(), model, df) == pytest.approx(
            expected, abs=1e-12
        )


def test_small_trees_reach_same_leaves_without_per_row_lookup(spark, monkeypatch):
    class ArrayWithoutTake(np.ndarray):
        take = None

    tree_ensemble = ensemble.extract_ensemble(
        make_training_set(spark, Churn()).boost(BoostingParams(3, 5))
    )
    features = np.random.default_rng(0).choice(
        [*tree_ensemble.thresholds, np.nan, -9, 9], (len(tree_ensemble.used) + 1, 2000)
    )
    fast_path_leaves = [
        leaves.tolist()
        for leaves in tree_ensemble.leaves(features.view(ArrayWithoutTake))
    ]
    monkeypatch.setattr(ensemble, "_FEW_LEAVES", 0)
    assert fast_path_leaves == [
        leaves.tolist() for leaves in tree_ensemble.leaves(features)
    ]
