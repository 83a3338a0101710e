"""Tests that block histograms are exact and that blocks use the narrowest dtypes that fit their values."""

import gc

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.test_trees import make_training_set
from tillmark.models import trees
from tillmark.models.binned import Bag, histograms, labels
from tillmark.models.boosting import Churn


@pytest.mark.parametrize("chances", [[1.0], [0.7], [0.6, 0.3, 0.1]])
def test_62_bit_histogram_sums_match_reference_with_many_one_hot_splits(chances):
    rng = np.random.default_rng(0)
    bagging_sample = Bag(chances, 2_654_435_761, 7)
    block = {
        "numeric": rng.integers(4, size=(1, 1000), dtype=np.uint8),
        "profiles": (
            4 + 2 * np.arange(15)[:, None] + rng.integers(2, size=(15, 200))
        ).astype(np.uint8),
        "profile": rng.integers(200, size=1000, dtype=np.uint8),
        "label": rng.integers(-(2**50), 2**52, size=1000).astype(float),
        "key": rng.integers(2**32, size=1000, dtype=np.uint32),
        "margin": np.zeros(1000),
    }
    conditions = {
        node: (node, 2 + 2 * node, 2 + 2 * node, 4 + 2 * node) for node in range(1, 16)
    }
    expected = np.zeros((16, 2, 34), np.int64)
    for row, weight in enumerate(bagging_sample.copies(block["key"]).tolist()):
        row_bins, node = [
            block["numeric"][0, row],
            *block["profiles"][:, block["profile"][row]],
        ], 1
        while node < 16:
            node = 2 * node + (3 + 2 * node in row_bins)
        expected[node - 16, :, row_bins] += weight, weight * int(block["label"][row])
    (leaf_histograms,) = histograms(
        [0, 34], conditions, list(range(16, 32)), labels, 1.0, bagging_sample, [block]
    )
    (root_histogram,) = histograms(
        [0, 34], {}, [1], labels, 1.0, bagging_sample, [block]
    )
    assert (leaf_histograms == expected).all() and (
        root_histogram == expected.sum(axis=0)
    ).all()


def test_class_labels_and_low_cardinality_profiles_use_narrow_dtypes(spark):
    training = make_training_set(spark, Churn())
    with trees.binned_rows(training.rows, training.slot_count, seed=0) as binned:
        assert (
            binned.blocks.map(
                lambda block: block["label"].nbytes + block["profile"].nbytes
            ).sum()
            <= 3 * binned.count
        )


def test_histogram_task_leaves_few_gc_tracked_objects(spark):
    def count_tracked_objects(blocks):
        gc.unfreeze()
        list(histograms([0, 2], {}, [1], labels, 1.0, Bag([1.0], 1, 0), blocks))
        yield len(gc.get_objects())

    assert (
        spark.sparkContext.parallelize([], 2).mapPartitions(count_tracked_objects).max()
        < 1000
    )


def test_repeated_labels_are_dictionary_encoded_losslessly(spark):
    training = make_training_set(spark, Churn())
    relabeled_df = training.rows.withColumn("label", F.col("row_id") % 9 * 12.25)
    with trees.binned_rows(relabeled_df, training.slot_count, seed=0) as binned:
        assert (
            binned.blocks.map(lambda block: block["label"].nbytes).sum() == binned.count
        )
        assert binned.grow(labels, Bag([1.0], 1, 0), depth=0).means == {1: 49.0}
