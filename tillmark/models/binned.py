"""Blocks of binned training rows and per-task histogram aggregation, in NumPy.

The cost per row depends on its numeric features and active one-hot slots, not on the width of the encoding. Rows in
a block with identical one-hot values, which is typical of a customer's purchases, are deduplicated into one profile.
"""

import gc
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Row

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_ROWS = 100_000

# A task allocates far fewer Python objects than this, while importing NumPy, Arrow or pandas allocates more.
_MAX_TRACKED_OBJECTS = 10_000

# 62-bit sums are split at _LOW_BITS. _COUNTER_BIT leaves room to sum the low parts of 2 million sampled rows.
_LOW_BITS = 10
_COUNTER_BIT = 31

_ONE_HOT_COLUMNS = ("hot_slots", "z_scores")

_PACKED_DTYPES = {
    "numeric": "u1",
    "profiles": "u4",
    "profile": "u4",
    "label": "f8",
    "key": "u4",
}
PACKED_SCHEMA = ", ".join(f"{name} binary" for name in _PACKED_DTYPES)

Block = dict[str, np.ndarray]

# Maps each internal node to (slot, first bin of the slot, last bin that goes left, end of the slot's bin range).
SplitConditions = dict[int, tuple[int, int, int, int]]

# Computes a tree's training targets from the labels and the margins of all previous trees.
TargetFunction = Callable[[np.ndarray, np.ndarray], np.ndarray]


def get_vector_columns(columns: Iterable[str]) -> tuple[str, str]:
    """Return the slot and value column names of the most compact vector representation in `columns`."""
    return (
        _ONE_HOT_COLUMNS
        if set(_ONE_HOT_COLUMNS) <= set(columns)
        else ("slots", "slot_values")
    )


def labels(label: np.ndarray, _: np.ndarray) -> np.ndarray:
    """Return the labels unchanged, as the target for a tree that does not depend on previous trees."""
    return label


def log_loss_descent(label: np.ndarray, margin: np.ndarray) -> np.ndarray:
    """Return the negative gradient of MLlib's log loss, for labels of -1 and 1."""
    return 2 * (label - np.tanh(margin))


def squared_error_descent(label: np.ndarray, margin: np.ndarray) -> np.ndarray:
    """Return the negative gradient of the squared error."""
    return 2 * (label - margin)


@dataclass(frozen=True)
class Bag:
    """A tree's random row sample. `chances` holds the probabilities of being sampled at least once, twice, etc."""

    chances: Sequence[float]
    factor: int
    shift: int

    def copies(self, keys: np.ndarray) -> np.ndarray:
        """Return the number of times each row is sampled, determined only by its key."""
        hashes = keys * np.uint32(self.factor | 1) + np.uint32(self.shift)
        sample_counts = np.zeros(len(keys), np.uint8)
        for probability in self.chances:
            sample_counts += hashes <= np.uint32(probability * (2**32 - 1))
        return sample_counts


@dataclass(frozen=True)
class Bins:
    """Feature bins indexed across all slots. `starts` holds each slot's first bin and `tops` each bin's upper bound.

    The first `numeric` slots are dense. The rest are non-negative, so an absent slot falls into its first bin.
    A tree's `splits` map each internal node to the last bin that goes left. Node n has children 2n and 2n + 1.
    """

    numeric: int
    starts: np.ndarray
    tops: np.ndarray

    @property
    def slots(self) -> np.ndarray:
        """The slot index of each bin."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    def pack(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Bin rows with a feature vector, `label` and `key`, and pack them into one `PACKED_SCHEMA` row per block.

        The vector columns are either `slots` and `slot_values`, or `z_scores` and `hot_slots`.
        """
        buffer = []
        for batch in filter(len, batches):
            buffer.append(batch)
            if sum(map(len, buffer)) >= BLOCK_ROWS:
                yield self._packed(pa.concat_batches(buffer))
                buffer = []
        if buffer:
            yield self._packed(pa.concat_batches(buffer))

    def unpack(self, packed: Row, keyed: bool = True) -> Block:
        """Unpack a block into arrays with zero margins. If `keyed` is false, every tree uses each row exactly once."""
        block = {
            name: np.frombuffer(packed[name], dtype)
            for name, dtype in _PACKED_DTYPES.items()
            if keyed or name != "key"
        }
        profiles = block["profiles"].reshape(block["profile"].max() + 1, -1).T
        # Every pass scans the whole block, so downcast each array to the smallest dtype that fits.
        return block | {
            **_compress_labels(block["label"]),
            "profile": block["profile"].astype(np.min_scalar_type(profiles.shape[1])),
            "numeric": block["numeric"].reshape(-1, self.numeric).T.copy(),
            "profiles": profiles.astype(np.min_scalar_type(len(self.tops)), order="C"),
            "margin": np.zeros(len(block["label"])),
        }

    def conditions(self, splits: dict[int, int]) -> SplitConditions:
        """Convert `splits` to conditions that can be evaluated without the bin definitions."""
        slots = np.searchsorted(self.starts, list(splits.values()), "right") - 1
        bounds = (
            slots.tolist(),
            self.starts[slots].tolist(),
            splits.values(),
            self.starts[slots + 1].tolist(),
        )
        return dict(zip(splits, zip(*bounds)))

    def _bins_of(self, slots: np.ndarray, values: np.ndarray) -> np.ndarray:
        # Complex numbers sort lexicographically, so one search covers all one-hot slots. Most of their values are 1.
        search_keys = self.slots + 1j * self.tops
        bins = (
            np.searchsorted(search_keys, np.arange(len(self.starts) - 1) + 1j)
            .astype(np.uint32)
            .take(slots)
        )
        fractional_indices = np.flatnonzero((values != 1) & (slots >= self.numeric))
        bins[fractional_indices] = np.searchsorted(
            search_keys, slots[fractional_indices] + 1j * values[fractional_indices]
        )
        for slot, (start, end) in enumerate(pairwise(self.starts[: self.numeric + 1])):
            indices = np.flatnonzero(slots == slot)
            bins[indices] = start + np.searchsorted(
                self.tops[start:end], values[indices]
            )
        return bins

    def _sparse_bins(
        self, slots: np.ndarray, values: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's slot-relative bins for numeric slots and global bins for its other active slots."""
        row_bins = np.full(
            (len(sizes), max(sizes.max(), self.numeric + 1)),
            self.starts[self.numeric],
            np.uint32,
        )
        row_bins[np.arange(row_bins.shape[1]) < sizes[:, None]] = self._bins_of(
            slots, values
        )
        return (
            row_bins[:, : self.numeric] - self.starts[: self.numeric],
            row_bins[:, self.numeric :].copy(),
        )

    def _one_hot_bins(
        self, hot_slots: np.ndarray, z_scores: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Like `_sparse_bins`, for rows whose `hot_slots` all have the value 1."""
        slots = np.arange(len(self.starts) - 1)
        active_bins = np.full(
            (len(sizes), max(sizes.max(), 1)), self.starts[self.numeric], np.uint32
        )
        active_bins[np.arange(active_bins.shape[1]) < sizes[:, None]] = self._bins_of(
            slots, np.ones(len(slots))
        ).take(hot_slots)
        by_slot = zip(pairwise(self.starts), z_scores.reshape(-1, self.numeric).T)
        return (
            np.column_stack(
                [
                    np.searchsorted(self.tops[start:end], values)
                    for (start, end), values in by_slot
                ]
            ),
            active_bins,
        )

    def _packed(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        vector_columns = get_vector_columns(batch.column_names)
        slots, values = (batch[name].flatten().to_numpy() for name in vector_columns)
        label = batch["label"].to_numpy()
        sizes = batch[vector_columns[0]].value_lengths().to_numpy()
        if not (np.isfinite(values).all() and np.isfinite(label).all()):
            raise ValueError("inputs and labels must be finite")
        numeric_bins, active_bins = (
            self._one_hot_bins
            if vector_columns == _ONE_HOT_COLUMNS
            else self._sparse_bins
        )(slots, values, sizes)
        profile_bytes = pa.Array.from_buffers(
            pa.binary(active_bins[0].nbytes),
            len(active_bins),
            [None, pa.py_buffer(active_bins)],
        )
        profile_ids = profile_bytes.dictionary_encode().indices.to_numpy()
        row_by_profile = np.empty(profile_ids.max() + 1, np.intp)
        row_by_profile[profile_ids] = np.arange(len(profile_ids))
        arrays = {
            "numeric": numeric_bins,
            "profiles": active_bins[row_by_profile],
            "profile": profile_ids,
            "label": label,
            "key": batch["key"].to_numpy(),
        }
        return pa.record_batch(
            {
                name: [arrays[name].astype(dtype).tobytes()]
                for name, dtype in _PACKED_DTYPES.items()
            }
        )


def histograms(
    starts: list[int],
    conditions: SplitConditions,
    nodes: list[int],
    target: TargetFunction,
    unit: float,
    bag: Bag,
    blocks: Iterable[Block],
) -> Iterator[np.ndarray]:
    """Compute each node's sampled row count and target sum per bin, with targets quantized in steps of `unit`.

    `starts` holds the first bin of each numeric slot, followed by the total number of bins.
    """
    _freeze_gc()
    totals = np.zeros((len(nodes), 2, starts[-1]), np.int64)
    totals_by_node = dict(zip(nodes, totals))
    for block in blocks:
        sample_counts = (
            bag.copies(block["key"])
            if "key" in block
            else np.ones(len(block["margin"]), np.uint8)
        )
        for node, row_mask in _iter_leaf_masks(
            _make_split_evaluator(block, conditions), conditions, 1, sample_counts > 0
        ):
            if node in totals_by_node:
                row_indices = np.flatnonzero(row_mask)
                row_indices = (
                    np.repeat(row_indices, sample_counts[row_indices])
                    if len(bag.chances) > 1
                    else row_indices
                )
                is_full_block = len(row_indices) == len(row_mask) and row_mask.all()
                numeric_bins, profile_ids, label, margin = (
                    (
                        block[name]
                        if is_full_block
                        else block[name].take(row_indices, axis=-1, mode="clip")
                    )
                    for name in ("numeric", "profile", "label", "margin")
                )
                label = (
                    block["label_values"].take(label, mode="clip")
                    if "label_values" in block
                    else label
                )
                targets = np.rint(
                    target(label.astype(float, copy=False), margin) / unit
                ).astype(np.int64)
                totals_by_node[node] += _compute_histogram(
                    starts, numeric_bins, block["profiles"], profile_ids, targets
                )
    yield totals


def advanced(
    conditions: SplitConditions, steps: dict[int, float], block: Block
) -> Block:
    """Return the block with each row's margin incremented by its leaf value from `steps`."""
    leaf_indices = np.zeros(len(block["margin"]), np.min_scalar_type(len(steps)))
    leaf_values = []
    for node, row_mask in _iter_leaf_masks(
        _make_split_evaluator(block, conditions),
        conditions,
        1,
        np.ones(len(leaf_indices), bool),
    ):
        leaf_indices += row_mask.view(np.uint8) * leaf_indices.dtype.type(
            len(leaf_values)
        )
        leaf_values.append(steps[node])
    return block | {"margin": block["margin"] + np.take(leaf_values, leaf_indices)}


def _compress_labels(label: np.ndarray) -> Block:
    """Classes as bytes, and labels that repeat, as a customer's lifetime value does, as places in `label_values`."""
    if np.isin(label, (-1, 0, 1)).all():
        return {"label": label.astype(np.int8)}
    values, indices = np.unique(label, return_inverse=True)
    indices = indices.astype(np.min_scalar_type(len(values)))
    is_smaller = values.nbytes + indices.nbytes < label.nbytes
    return (
        {"label": indices, "label_values": values} if is_smaller else {"label": label}
    )


def _freeze_gc() -> None:
    """Exclude imported modules from post-task garbage collection, which takes longer than aggregating a tree level."""
    if TaskContext.get() and len(gc.get_objects()) > _MAX_TRACKED_OBJECTS:
        gc.collect()
        gc.freeze()


def _make_split_evaluator(
    block: Block, conditions: SplitConditions
) -> Callable[[int], np.ndarray]:
    """Build a function flagging rows that go right at a node. One-hot nodes are evaluated 8 at a time, in pre-order."""
    numeric_bins = block["numeric"]
    profiles = block["profiles"]
    one_hot_nodes = sorted(
        (node for node, (slot, *_) in conditions.items() if slot >= len(numeric_bins)),
        key=bin,
    )
    bit_positions = {node: divmod(index, 8) for index, node in enumerate(one_hot_nodes)}
    min_bins = profiles.min(axis=1)
    max_bins = profiles.max(axis=1)

    @lru_cache(maxsize=1)
    def compute_bitmasks(group: int) -> np.ndarray:
        bitmasks = np.zeros(profiles.shape[1], np.uint8)
        for bit, node in enumerate(one_hot_nodes[8 * group : 8 * group + 8]):
            *_, split_bin, end = conditions[node]
            candidates = profiles[(max_bins > split_bin) & (min_bins < end)]
            bitmasks |= ((candidates > split_bin) & (candidates < end)).any(
                axis=0
            ).view(np.uint8) * np.uint8(1 << bit)
        return bitmasks.take(block["profile"])

    def goes_right(node: int) -> np.ndarray:
        if node in bit_positions:
            group, bit = bit_positions[node]
            return compute_bitmasks(group) & (1 << bit) > 0
        slot, start, split_bin, _ = conditions[node]
        return numeric_bins[slot] > split_bin - start

    return goes_right


def _iter_leaf_masks(
    goes_right: Callable[[int], np.ndarray],
    conditions: SplitConditions,
    node: int,
    row_mask: np.ndarray,
) -> Iterator[tuple[int, np.ndarray]]:
    """Route the rows in `row_mask` down from `node`, yielding each non-empty leaf with its row mask."""
    if not row_mask.any():
        return
    if node not in conditions:
        yield node, row_mask
        return
    right_mask = row_mask & goes_right(node)
    yield from _iter_leaf_masks(goes_right, conditions, 2 * node, row_mask ^ right_mask)
    yield from _iter_leaf_masks(goes_right, conditions, 2 * node + 1, right_mask)


def _compute_histogram(
    starts: list[int],
    numeric_bins: np.ndarray,
    profiles: np.ndarray,
    profile_ids: np.ndarray,
    targets: np.ndarray,
) -> np.ndarray:
    """Compute the row count and the sum of `targets` per bin.

    One complex addition accumulates both. The real part holds a target's high bits, and the imaginary part packs a
    row counter above its low bits. Both parts remain integers below 2 ** 53, so there is no rounding error.
    """
    terms, totals, profile_totals = (
        np.zeros(size, complex)
        for size in (len(targets), starts[-1], profiles.shape[1])
    )
    terms.real, terms.imag = (
        targets >> _LOW_BITS,
        targets & (2**_LOW_BITS - 1) | 2**_COUNTER_BIT,
    )
    for start, bins in zip(starts, numeric_bins):
        np.add.at(totals[start:], bins.astype(np.intp), terms)
    np.add.at(profile_totals, profile_ids.astype(np.intp), terms)
    active_ids = np.flatnonzero(profile_totals.imag > 0)
    if len(active_ids) < len(profile_totals):
        profiles, profile_totals = profiles.take(
            active_ids, axis=1, mode="clip"
        ), profile_totals.take(active_ids)
    for bins in profiles:
        np.add.at(totals, bins.astype(np.intp), profile_totals)
    high_sums = totals.real.astype(np.int64)
    counts_and_low_sums = totals.imag.astype(np.int64)
    return np.stack(
        [
            counts_and_low_sums >> _COUNTER_BIT,
            (high_sums << _LOW_BITS) + (counts_and_low_sums & (2**_COUNTER_BIT - 1)),
        ]
    )
