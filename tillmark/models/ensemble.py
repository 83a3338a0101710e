"""Vectorized scoring of sparse rows with gradient-boosted trees, one Arrow batch at a time.

MLlib's `transform` builds a vector object per row and searches it at every node. This module converts each batch to a
dense matrix of the slots the trees use, then evaluates a node or descends a level for all rows at once.
"""

import re
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml import Model, PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CELLS_AT_ONCE = 4_000_000

# Up to this many leaves, evaluating every node for all rows is faster than following each row's decision path.
_FEW_LEAVES = 64

# PySpark only exposes a tree's nodes through its debug string, which lists them in pre-order at full precision.
_NODE = re.compile(r"If \(feature (\d+) (.+)\)|Predict: (\S+)")


@dataclass(frozen=True)
class Ensemble:
    """Flattened nodes of all trees. Leaves come first, tree by tree in MLlib order, with weighted values in `steps`.

    Each node compares the slot `used[places[node]]` with its threshold. Its `children` are ordered (right, left),
    and a leaf points to itself.
    """

    steps: np.ndarray
    roots: list[int]
    used: np.ndarray
    places: np.ndarray
    thresholds: np.ndarray
    children: np.ndarray

    def tables(
        self, slots: pa.Array, values: pa.Array
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield chunks of bounded size, each as a row slice and a dense matrix indexed by used slot and row."""
        chunk_size = max(_CELLS_AT_ONCE // len(self.used), 1)
        unused_index = len(self.used)
        index_by_slot = np.full(self.used[-1] + 2, unused_index)
        index_by_slot[self.used] = np.arange(unused_index)
        for rows in (
            slice(start, start + chunk_size)
            for start in range(0, len(slots), chunk_size)
        ):
            sizes = slots[rows].value_lengths().to_numpy()
            offsets = index_by_slot.take(
                slots[rows].flatten().to_numpy(), mode="clip"
            ) * len(sizes)
            matrix = np.zeros((unused_index + 1, len(sizes)))
            matrix.put(
                offsets + np.arange(len(sizes)).repeat(sizes),
                values[rows].flatten().fill_null(0).to_numpy(),
            )
            yield rows, matrix

    def leaves(self, matrix: np.ndarray) -> Iterator[np.ndarray]:
        """For each tree, yield the leaf index of every input row, given a matrix from `tables`."""
        row_indices = np.arange(matrix.shape[1])
        offsets = self.places * matrix.shape[1]
        for root in self.roots:
            first_leaf = self._outermost_leaf(root, 1)
            last_leaf = self._outermost_leaf(root, 0)
            if first_leaf < last_leaf < first_leaf + _FEW_LEAVES:
                yield self._leaves_under(root, first_leaf, matrix).astype(
                    np.intp
                ) + first_leaf
                continue
            nodes = self.children[root].take(
                matrix[self.places[root]] <= self.thresholds[root]
            )
            while nodes.max() >= len(self.steps):
                is_left = matrix.take(
                    offsets.take(nodes) + row_indices
                ) <= self.thresholds.take(nodes)
                nodes = self.children.take(nodes + nodes + is_left)
            yield nodes

    def _outermost_leaf(self, node: int, side: int) -> int:
        while node >= len(self.steps):
            node = self.children.item(node, side)
        return node

    def _leaves_under(
        self, node: int, first_leaf: int, matrix: np.ndarray
    ) -> np.ndarray | int:
        """Return the leaf each row would reach from `node`, as a uint8 offset from the tree's `first_leaf`."""
        if node < len(self.steps):
            return node - first_leaf
        right, left = (
            self._leaves_under(child, first_leaf, matrix)
            for child in self.children[node].tolist()
        )
        is_left = matrix[self.places.item(node)] <= self.thresholds.item(node)
        return right - is_left.view(np.uint8) * (right - left)


def extract_ensemble(model: Model) -> Ensemble:
    """Extract the trees from an MLlib GBT model, or from a pipeline whose last stage is one."""
    gbt_model = model.stages[-1] if isinstance(model, PipelineModel) else model
    parsed_trees = [
        _NODE.findall(tree.toDebugString()) for tree in gbt_model._java_obj.trees()
    ]
    num_leaves = sum(bool(value) for nodes in parsed_trees for *_, value in nodes)
    leaf_values = []
    roots = []
    slots = [0] * num_leaves
    thresholds = [0.0] * num_leaves
    children = [[leaf, leaf] for leaf in range(num_leaves)]
    for nodes, weight in zip(parsed_trees, gbt_model.treeWeights, strict=True):
        parent_stack = [roots]
        for slot, condition, value in nodes:
            parent_stack.pop().append(len(leaf_values) if value else len(children))
            if value:
                leaf_values.append(weight * float(value))
            else:
                slots.append(int(slot))
                thresholds.append(float(condition.removeprefix("<=")))
                children.append([])
                parent_stack += [children[-1]] * 2
    used_slots, slot_indices = np.unique(slots, return_inverse=True)
    return Ensemble(
        np.array(leaf_values),
        roots,
        used_slots,
        slot_indices,
        np.array(thresholds),
        np.fliplr(children).copy(),
    )


def get_sparse_columns(rows: DataFrame) -> tuple[Column, Column]:
    """Return the `slots` and `slot_values` columns, deriving them from the `features` vector if they are missing."""
    if {"slots", "slot_values"} <= set(rows.columns):
        return F.col("slots"), F.col("slot_values")
    vector = F.unwrap_udt("features")
    slots = F.coalesce(
        vector["indices"], F.sequence(F.lit(0), F.size(vector["values"]) - 1)
    )
    return slots.alias("slots"), vector["values"].alias("slot_values")


def sum_leaf_values(
    ensemble: Ensemble, leaf_values: np.ndarray, rows: DataFrame
) -> Column:
    """Sum the scalars or arrays in `leaf_values` over the leaves that each encoded row reaches."""

    def sum_batch(slots: pa.Array, values: pa.Array) -> pa.Array:
        sums = np.zeros((len(slots), *leaf_values.shape[1:]))
        for row_slice, matrix in ensemble.tables(slots, values):
            for leaves in ensemble.leaves(matrix):
                sums[row_slice] += leaf_values.take(leaves, axis=0)
        if sums.ndim == 1:
            return pa.array(sums)
        return pa.ListArray.from_arrays(
            np.arange(0, sums.size + 1, sums.shape[1]), sums.ravel()
        )

    return F.arrow_udf(
        sum_batch, "double" if leaf_values.ndim == 1 else "array<double>"
    )(*get_sparse_columns(rows))


def predict_margin(model: Model, rows: DataFrame) -> Column:
    """Return each encoded row's margin: the weighted sum of the model's tree predictions."""
    ensemble = extract_ensemble(model)
    return sum_leaf_values(ensemble, ensemble.steps, rows)


def predict_staged_margins(
    model: Model, tree_counts: Sequence[int], rows: DataFrame
) -> Column:
    """Return an array per encoded row with the margin of the first n trees for each n in `tree_counts`."""
    ensemble = extract_ensemble(model)

    def predict_batch(slots: pa.Array, values: pa.Array) -> pa.Array:
        staged_margins = np.zeros((len(slots), len(tree_counts)))
        for row_slice, matrix in ensemble.tables(slots, values):
            margins = np.zeros(matrix.shape[1])
            for num_trees, leaves in enumerate(ensemble.leaves(matrix), 1):
                margins += ensemble.steps.take(leaves)
                staged_margins[row_slice, np.equal(tree_counts, num_trees)] = margins[
                    :, None
                ]
        return pa.ListArray.from_arrays(
            np.arange(0, staged_margins.size + 1, len(tree_counts)),
            staged_margins.ravel(),
        )

    return F.arrow_udf(predict_batch, "array<double>")(*get_sparse_columns(rows))
