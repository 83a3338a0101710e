"""Tree ensembles on sparse vectors, trained with Spark aggregations and exported as MLlib models.

MLlib's estimators store and scan every vector slot of every row. One-hot cardinality increases as a shop grows, so
their cost rises much faster than the data volume. Here each tree level is one aggregation over the active slots only,
following MLlib's rules for split thresholds, gains and leaf values. Sums use integer arithmetic, so the model does not
depend on the partitioning.
"""

import json
import math
import operator
import pickle
import sys
import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import cache, partial

import numpy as np
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.functions.draws import random_bits, random_fraction
from tillmark.models.binned import (
    BLOCK_ROWS,
    PACKED_SCHEMA,
    Bag,
    Bins,
    TargetFunction,
    advanced,
    histograms,
    get_vector_columns,
)
from tillmark.operators.features import NUMERIC_INPUTS
from tillmark.session import create_local_df, scratch_folder, shared_folder
from tillmark.sources import files

# Maximum bins per slot. With MLlib's default of 32, all frequent buyers fall into one or two bins.
BINS = 256

# Minimum sample size for computing bin edges, as in MLlib. The histograms are then built from all rows.
_BORDER_ROWS = 10_000

_MAX_ROWS_PER_TASK = 4_000_000
_BINS_PER_PASS = 2**19
_TASKS_SUMMED_AT_ONCE = 48
_CHECKPOINT_EVERY = 50

_NODE_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double, impurityStats: array<double>, "
    "rawCount: bigint, gain: double, leftChild: int, rightChild: int, "
    "split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"
)


@dataclass
class Tree:
    """Row count and mean target per node, plus split and gain per internal node, indexed as in `Bins`."""

    counts: dict[int, int] = field(default_factory=dict)
    means: dict[int, float] = field(default_factory=dict)
    splits: dict[int, int] = field(default_factory=dict)
    gains: dict[int, float] = field(default_factory=dict)

    def splits_above(self, nodes: Sequence[int]) -> dict[int, int]:
        """Return the splits of all ancestors of `nodes`."""
        return {
            node >> shift: self.splits[node >> shift]
            for node in nodes
            for shift in range(1, node.bit_length())
        }


@cache
class _PrePickledFunction:
    """A wrapper that pickles a function once and deserialises to that function on the executors.

    Pickling it again for every tree level would block all concurrent fits.
    """

    def __init__(self, function: Callable):
        self.function = function
        self.pickled = cloudpickle.dumps(function)

    def __call__(self, *args):
        return self.function(*args)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.pickled,)


def _compute_bin_edges(values: np.ndarray, rows: int, most_bins: int) -> np.ndarray:
    """Return midpoints that split a slot into roughly equal-frequency bins.

    `rows` is the total row count. Rows with no entry in `values` are implicit zeros.
    """
    distinct, counts = np.unique(np.append(values, 0), return_counts=True)
    counts[distinct == 0] += rows - len(values) - 1
    distinct = distinct[counts > 0]
    cum_counts = counts[counts > 0].cumsum()
    if len(distinct) < 2:
        # Allow a split on a one-hot level that is too rare to appear in the sample.
        return np.array([0.5])
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(midpoints) < most_bins:
        return midpoints
    edge_indices = []
    for index, mid_count in enumerate(
        ((cum_counts[:-1] + cum_counts[1:]) / 2).tolist()
    ):
        if mid_count > (len(edge_indices) + 1) * rows / most_bins:
            edge_indices.append(index)
    return midpoints[edge_indices]


def _fit_bins(
    rows: DataFrame, row_count: int, slot_count: int, seed: int, most_bins: int
) -> Bins:
    fraction = max(most_bins**2, _BORDER_ROWS) / row_count
    sample_df = rows.where(
        random_fraction(F.col("row_id"), "bin borders", seed) < fraction
    )
    sample = sample_df.select("slots", "slot_values").toArrow()
    slots, values = (
        column.combine_chunks().flatten().to_numpy() for column in sample.columns
    )
    values_by_slot = np.split(
        values[np.argsort(slots)],
        np.bincount(slots, minlength=slot_count).cumsum()[:-1],
    )
    upper_edges = [
        np.append(_compute_bin_edges(vals, len(sample), most_bins), sys.float_info.max)
        for vals in values_by_slot
    ]
    return Bins(
        len(NUMERIC_INPUTS),
        np.cumsum([0, *map(len, upper_edges)]),
        np.concatenate(upper_edges),
    )


class BinnedRows:
    """Binned training rows cached on the executors, each with its margin from the trees added so far."""

    def __init__(self, bins: Bins, blocks: RDD, row_count: int, max_abs_label: float):
        self.bins = bins
        self.blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        self.count = row_count
        self.largest_error = max_abs_label
        self.added = 0
        self.outdated = []

    def grow(
        self,
        target_fn: TargetFunction,
        bag: Bag,
        depth: int,
        min_leaf_rows: int = 1,
        feature_mask_fn: Callable | None = None,
    ) -> Tree:
        """Fit a regression tree to `target_fn`. `feature_mask_fn` returns a mask of the slots a node may split on."""
        # Fixed-point scale: no target exceeds twice the largest error, so the integer sums cannot overflow.
        scale = 2.0 ** (
            math.frexp(2 * self.largest_error * self.count * len(bag.chances))[1] - 62
        )
        tree = Tree()
        slots = self.bins.slots
        pending = [(1, None)]
        batch_size = max(_BINS_PER_PASS // len(slots), 1)
        is_slot_start = np.diff(slots, prepend=-1) > 0
        slot_ends = self.bins.starts[slots + 1] - 1
        while pending:
            batch, pending = dict(pending[-batch_size:]), pending[:-batch_size]
            node_histograms = self._histograms(tree, list(batch), target_fn, scale, bag)
            # Histogram subtraction: aggregate only the smaller child and derive its sibling from the parent.
            node_histograms |= {
                node ^ 1: parent - node_histograms[node]
                for node, parent in batch.items()
                if parent is not None
            }
            for node, histogram in node_histograms.items():
                # Skip empty bins: they give the same split as the preceding bin, which wins the tie.
                candidates = np.flatnonzero(is_slot_start | (histogram[0] > 0))
                totals = histogram[:, : self.bins.starts[1]].sum(axis=1)
                cumulative = histogram.cumsum(axis=1)
                right = cumulative.take(
                    slot_ends[candidates], axis=1
                ) - cumulative.take(candidates, axis=1)
                left = totals[:, None] - right
                is_valid = np.minimum(left[0], right[0]) >= min_leaf_rows
                gains = _gains(left, right) * (
                    is_valid & feature_mask_fn()[slots[candidates]]
                    if feature_mask_fn
                    else is_valid
                )
                best = int(gains.argmax())
                node_stats = {node: totals}
                if gains[best] > 0 and depth:
                    tree.splits[node], tree.gains[node] = (
                        int(candidates[best]),
                        float(gains[best]) * scale**2,
                    )
                    node_stats |= {
                        2 * node: left[:, best],
                        2 * node + 1: right[:, best],
                    }
                    if node.bit_length() < depth:
                        pending.append(
                            (2 * node + int(right[0, best] < left[0, best]), histogram)
                        )
                for node_id, (count, total) in node_stats.items():
                    tree.counts[node_id], tree.means[node_id] = int(count), float(
                        total * scale / max(count, 1)
                    )
        return tree

    def add(self, tree: Tree, weight: float) -> None:
        """Add the weighted predictions of `tree` to the margins."""
        deltas = {node: weight * mean for node, mean in tree.means.items()}
        self.outdated.append(self.blocks)
        # Every update since the last checkpoint is serialised with each task, so the closure must not capture the bins.
        self.blocks = self.blocks.map(
            partial(
                _PrePickledFunction(advanced), self.bins.conditions(tree.splits), deltas
            )
        )
        self.blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        self.largest_error += max(map(abs, deltas.values()))
        self.added += 1
        if self.added % _CHECKPOINT_EVERY == 0:
            self.blocks.checkpoint()

    def _histograms(
        self,
        tree: Tree,
        nodes: list[int],
        target_fn: TargetFunction,
        scale: float,
        bag: Bag,
    ) -> dict[int, np.ndarray]:
        bin_offsets = [
            *self.bins.starts[: self.bins.numeric].tolist(),
            len(self.bins.tops),
        ]
        conditions = self.bins.conditions(tree.splits_above(nodes))
        build_histograms = partial(
            _PrePickledFunction(histograms),
            bin_offsets,
            conditions,
            nodes,
            _PrePickledFunction(target_fn),
            scale,
            bag,
        )
        reduce_depth = max(
            math.ceil(math.log(self.blocks.getNumPartitions(), _TASKS_SUMMED_AT_ONCE)),
            1,
        )
        per_partition = self.blocks.mapPartitions(build_histograms)
        totals = (
            per_partition.treeReduce(operator.add, reduce_depth)
            if reduce_depth > 1
            else sum(per_partition.collect())
        )
        while self.outdated:
            self.outdated.pop().unpersist()
        return dict(zip(nodes, totals))


def _gains(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute each split's variance reduction from the count and sum on each side. Rounding error counts as no gain."""
    (left_count, left_sum), (right_count, right_sum) = left.astype(float), right.astype(
        float
    )
    left_mean = left_sum / np.maximum(left_count, 1)
    right_mean = right_sum / np.maximum(right_count, 1)
    mean_diff = np.abs(left_mean - right_mean)
    mean_diff *= mean_diff > 1e-14 * np.abs(left_mean + right_mean)
    return (
        left_count
        * right_count
        * np.square(mean_diff / np.maximum(left_count + right_count, 1))
    )


def _dealt_evenly(blocks: DataFrame, tasks: int) -> DataFrame:
    """Distribute blocks round-robin over `tasks` partitions, starting from each source partition's ID.

    `repartition` starts at a random offset, which causes skew when there are few blocks. Every tree level then waits
    for the stragglers.
    """
    position = F.spark_partition_id() + F.monotonically_increasing_id() % 2**33
    return (
        blocks.withColumn("task", (position % tasks).cast("int"))
        .repartitionById(tasks, "task")
        .drop("task")
    )


@contextmanager
def binned_rows(
    rows: DataFrame,
    slot_count: int,
    seed: int,
    most_bins: int = BINS,
    side_by_side: int = 1,
    bagged: bool = True,
) -> Iterator[BinnedRows]:
    """Bin and cache rows with `row_id`, `slots`, `slot_values` and `label` for the duration of training.

    Cores are divided among `side_by_side` concurrent fits, since launching a task costs as much as aggregating several
    blocks. If `bagged` is false, every tree trains on all rows, so no tree level has to read the sampling keys.
    """
    row_count, max_abs_label = rows.agg(F.count("*"), F.max(F.abs("label"))).first()
    if not row_count:
        raise ValueError("there are no usable rows to train on")
    shared_folder(rows.sparkSession)
    bins = _fit_bins(rows, row_count, slot_count, seed, most_bins)
    cores = math.ceil(rows.sparkSession.sparkContext.defaultParallelism / side_by_side)
    tasks = min(
        math.ceil(row_count / BLOCK_ROWS),
        cores * math.ceil(row_count / (cores * _MAX_ROWS_PER_TASK)),
    )
    keyed_df = rows.select(
        *get_vector_columns(rows.columns),
        "label",
        random_bits(F.col("row_id"), "bags", seed).alias("key"),
    )
    packed_df = _dealt_evenly(keyed_df.mapInArrow(bins.pack, PACKED_SCHEMA), tasks)
    binned = BinnedRows(
        bins,
        packed_df.rdd.map(partial(bins.unpack, keyed=bagged)),
        row_count,
        max_abs_label,
    )
    try:
        yield binned
    finally:
        for blocks in (*binned.outdated, binned.blocks):
            blocks.unpersist()


def _serialise_nodes(
    tree: Tree, slots: np.ndarray, upper_edges: np.ndarray
) -> Iterator[tuple]:
    """Yield nodes in pre-order, in MLlib's storage format. Variances are NaN, as no score or importance uses them."""
    node_ids = {
        node: node_id for node_id, node in enumerate(sorted(tree.means, key=bin))
    }
    for node, node_id in node_ids.items():
        count, mean = tree.counts[node], tree.means[node]
        common_fields = (
            node_id,
            mean,
            math.nan,
            [float(count), count * mean, math.nan],
            count,
        )
        if node in tree.splits:
            split = (
                int(slots[tree.splits[node]]),
                [float(upper_edges[tree.splits[node]])],
                -1,
            )
            yield *common_fields, tree.gains[node], node_ids[2 * node], node_ids[
                2 * node + 1
            ], split
        else:
            yield *common_fields, -1.0, -1, -1, (-1, [], -1)


def to_mllib_model(
    spark: SparkSession,
    kind: type[Model],
    parameters: dict,
    bins: Bins,
    trees: list[Tree],
    weights: list[float],
) -> Model:
    """Convert the trees to an MLlib ensemble of class `kind` by writing MLlib's model files and loading them."""

    def build_metadata(class_name: str, **entries) -> str:
        run_info = {
            "timestamp": int(time.time() * 1000),
            "sparkVersion": spark.version,
            "uid": uuid.uuid4().hex,
        }
        defaults = {
            "class": f"org.apache.spark.{class_name}",
            "defaultParamMap": {"impurity": "variance"},
        }
        return json.dumps(defaults | run_info | entries)

    model_dir = scratch_folder(spark, "ensemble")
    slots = bins.slots
    class_name = f"{kind.__module__.removeprefix('pyspark.')}.{kind.__name__}"
    metadata = build_metadata(
        class_name,
        paramMap=parameters,
        numFeatures=len(bins.starts) - 1,
        numTrees=len(trees),
    )
    files.write_text(spark, f"{model_dir}/metadata/part-00000", metadata)
    tree_class = "ml.regression.DecisionTreeRegressionModel"
    tree_metadata = [
        (tree_id, build_metadata(tree_class, paramMap={}), weight)
        for tree_id, weight in enumerate(weights)
    ]
    nodes = [
        (tree_id, node)
        for tree_id, tree in enumerate(trees)
        for node in _serialise_nodes(tree, slots, bins.tops)
    ]
    tables = {
        "treesMetadata": (tree_metadata, "treeID int, metadata string, weights double"),
        "data": (nodes, _NODE_SCHEMA),
    }
    for table_name, (rows, schema) in tables.items():
        create_local_df(spark, rows, schema).coalesce(1).write.parquet(
            f"{model_dir}/{table_name}"
        )
    return kind.load(model_dir)
