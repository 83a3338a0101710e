"""Gradient-boosted trees trained on sparse rows match MLlib's, regardless of partitioning or unused feature slots."""

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.regression import GBTRegressor

from tests import shops
from tillmark.models import trees
from tillmark.models.binned import Bag, labels
from tillmark.models.boosting import BoostingParams, Churn, LifetimeValue, TrainingSet
from tillmark.models.predictor import Predictor, build_labelled_vectors
from tillmark.operators.cleaning import clean_purchases
from tillmark.operators.encoding import Encoding, Scaling, build_features_and_encoding
from tillmark.session import create_local_df
from tillmark.settings import HISTORY_AS_OF


def make_training_set(spark, task, levels: int = 5) -> TrainingSet:
    """Build a noisy training set whose label depends on two numeric features and one categorical level.

    Every third row is interpolated between two levels.
    """
    rng, rows = np.random.default_rng(0), []
    for row_id in range(900):
        numeric_values = rng.normal(size=6).tolist()
        level = int(rng.integers(6, 10))
        weight = float(rng.random())
        level_weights = (
            {level: 1.0} if row_id % 3 else {level: weight, level + 1: 1 - weight}
        )
        target = (
            numeric_values[0]
            + abs(numeric_values[4])
            - 3 * level_weights.get(7, 0)
            + float(rng.normal(0, 0.5))
        )
        rows.append(
            (
                row_id,
                [*range(6), *level_weights],
                [*numeric_values, *level_weights.values()],
                target,
                float(target > 0),
            )
        )
    schema = "row_id long, slots array<int>, slot_values array<double>, clv double, churn double"
    df = create_local_df(spark, rows, schema)
    encoding = Encoding([], Scaling({}, {}), [list(range(levels))])
    return TrainingSet.store(
        task, df.withColumnRenamed(task.name, "label").coalesce(2), encoding
    )


def make_synthetic_features(spark):
    """Return the features and encoding for a synthetic dataset in which most older customers churn."""
    rows = [
        shops.make_purchase(
            n, n // 2, customer_age=20 + n % 50, churn=int(n % 50 + n % 7 > 30)
        )
        for n in range(120)
    ]
    return build_features_and_encoding(
        clean_purchases(shops.create_df(spark, "purchases", rows)), HISTORY_AS_OF
    )


def outputs(model, training_set: TrainingSet) -> list[float]:
    output_col, *_ = training_set.task.outputs().values()
    return [
        value
        for _, value in sorted(
            model.transform(training_set.rows).select("row_id", output_col).collect()
        )
    ]


@pytest.mark.parametrize(
    ("task", "estimator"),
    [(Churn(), GBTClassifier), (LifetimeValue(False), GBTRegressor)],
)
def test_scores_and_feature_importances_match_mllib(spark, task, estimator):
    training_set = make_training_set(spark, task)
    params = BoostingParams(3, max_depth=3, min_leaf_rows=10)
    model = training_set.boost(params).stages[-1]
    mllib_model = estimator(**params.parameters()).fit(training_set.rows)
    assert outputs(model, training_set) == pytest.approx(
        outputs(mllib_model, training_set), abs=1e-9
    )
    assert model.featureImportances.toArray() == pytest.approx(
        mllib_model.featureImportances.toArray(), abs=1e-9
    )


def test_model_is_independent_of_partitioning_passes_and_checkpointing(
    spark, monkeypatch
):
    training_set = make_training_set(spark, Churn())
    params = BoostingParams(3, max_depth=3, subsample=0.7)
    expected = outputs(training_set.boost(params), training_set)
    for name, value in {
        "BLOCK_ROWS": 300,
        "_BINS_PER_PASS": 1,
        "_CHECKPOINT_EVERY": 1,
    }.items():
        monkeypatch.setattr(trees, name, value)
    assert outputs(training_set.boost(params), training_set) == expected


def test_unused_slots_do_not_increase_cache_size(spark):
    training_set = make_training_set(spark, Churn(), levels=20_000)
    with trees.binned_rows(
        training_set.rows, training_set.slot_count, seed=0
    ) as binned:
        assert (
            binned.blocks.map(
                lambda block: sum(array.nbytes for array in block.values())
            ).sum()
            < 40 * binned.count
        )


def test_fitted_tree_keeps_task_closure_small_with_many_bins(spark):
    training_set = make_training_set(spark, Churn(), levels=20_000)
    with trees.binned_rows(
        training_set.rows, training_set.slot_count, seed=0
    ) as binned:
        binned.add(binned.grow(labels, Bag([1.0], 1, 0), depth=2), 1.0)
        assert len(cloudpickle.dumps(binned.blocks.func)) < 10_000


def test_single_fit_does_not_store_feature_vectors(spark, monkeypatch):
    features_df, encoding = make_synthetic_features(spark)
    params = BoostingParams(2)
    training_set = TrainingSet.store(
        Churn(), build_labelled_vectors(Churn(), features_df, encoding), encoding
    )
    monkeypatch.delattr(TrainingSet, "store")
    model = Predictor.fit(Churn(), features_df, encoding, params).pipeline
    assert outputs(model, training_set) == outputs(
        training_set.boost(params), training_set
    )


def test_blocks_are_evenly_distributed_across_tasks(spark, monkeypatch):
    training_set = make_training_set(spark, Churn())
    monkeypatch.setattr(trees, "BLOCK_ROWS", 1)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 8)
    with trees.binned_rows(
        training_set.rows.repartition(16), training_set.slot_count, seed=0
    ) as binned:
        assert binned.blocks.glom().map(len).collect() == [2] * 8


def test_histogram_code_is_not_repickled_for_later_trees(spark, monkeypatch):
    training_set = make_training_set(spark, Churn())
    pickled_names = set()
    original_reducer = cloudpickle.Pickler.reducer_override

    def reducer_spy(pickler, obj):
        pickled_names.add(getattr(obj, "__name__", None))
        return original_reducer(pickler, obj)

    with trees.binned_rows(
        training_set.rows, training_set.slot_count, seed=0
    ) as binned:
        first_tree = binned.grow(labels, Bag([1.0], 1, 0), depth=2)
        monkeypatch.setattr(cloudpickle.Pickler, "reducer_override", reducer_spy)
        assert binned.grow(labels, Bag([1.0], 1, 0), depth=2) == first_tree
    assert pickled_names and "histograms" not in pickled_names


def test_multi_level_histogram_aggregation_produces_same_tree(spark, monkeypatch):
    training_set = make_training_set(spark, Churn())
    monkeypatch.setattr(trees, "BLOCK_ROWS", 1)
    with trees.binned_rows(
        training_set.rows.repartition(8), training_set.slot_count, seed=0
    ) as binned:
        expected_tree = binned.grow(labels, Bag([1.0], 1, 0), depth=2)
        monkeypatch.setattr(trees, "_TASKS_SUMMED_AT_ONCE", 2)
        assert binned.grow(labels, Bag([1.0], 1, 0), depth=2) == expected_tree


@pytest.mark.parametrize("subsample", [1.0, 0.7])
def test_row_keys_are_cached_only_when_subsampling(spark, monkeypatch, subsample):
    add_calls = []
    monkeypatch.setattr(
        trees.BinnedRows,
        "add",
        lambda binned, tree, _: add_calls.append((binned.blocks.first(), tree)),
    )
    make_training_set(spark, Churn()).boost(BoostingParams(1, 1, subsample=subsample))
    ((block, tree),) = add_calls
    assert ("key" in block) == (tree.counts[1] != 900) == (subsample < 1)


def test_binning_does_not_materialise_one_hot_values(spark, monkeypatch, capsys):
    original_rebalance = trees._dealt_evenly
    monkeypatch.setattr(
        trees,
        "_dealt_evenly",
        lambda blocks, num_tasks: blocks.explain()
        or original_rebalance(blocks, num_tasks),
    )
    Predictor.fit(Churn(), *make_synthetic_features(spark), BoostingParams(1, 1))
    plan = capsys.readouterr().out
    assert "hot_slots" in plan and "slot_values" not in plan


def test_split_search_skips_empty_bins(spark, monkeypatch):
    training_set = make_training_set(spark, Churn())
    original_gains = trees._gains
    candidate_row_counts = []
    monkeypatch.setattr(
        trees,
        "_gains",
        lambda left, right: candidate_row_counts.append((left + right)[0])
        or original_gains(left, right),
    )
    training_set.boost(BoostingParams(1, 5))
    max_slots_per_row = 8
    assert all(
        len(row_counts) <= training_set.slot_count + max_slots_per_row * row_counts[0]
        for row_counts in candidate_row_counts
    )
    assert min(row_counts[0] for row_counts in candidate_row_counts) < 100


def test_stored_training_set_omits_one_hot_values_and_produces_same_model(spark):
    features_df, encoding = make_synthetic_features(spark)
    labelled_df = build_labelled_vectors(Churn(), features_df, encoding)
    compact_set, expanded_set = (
        TrainingSet.store(Churn(), df, encoding)
        for df in (labelled_df, labelled_df.drop("hot_slots"))
    )
    assert (
        "slot_values" not in spark.read.parquet(*compact_set.rows.inputFiles()).columns
    )
    assert outputs(compact_set.boost(BoostingParams(2)), compact_set) == outputs(
        expanded_set.boost(BoostingParams(2)), expanded_set
    )
