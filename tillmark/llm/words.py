"""Vectorized word tokenization and hashing for batches of texts, using NumPy arrays over their UTF-8 bytes.

Words and n-grams are compared by 64-bit hash, so two distinct values collide with probability 1 in 2^64.
"""

import re
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

# The golden-ratio increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def build_byte_class_table(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes in a regex character class to 1 and all other bytes to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


NOT_SPACE = build_byte_class_table(rb"[^\x20\x09-\x0D]")


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def extend_rolling_hashes(hashes: np.ndarray, next_hashes: np.ndarray) -> np.ndarray:
    """Extend each n-gram's polynomial rolling hash by one element."""
    return hashes * _GOLDEN_RATIO_64 + next_hashes


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + count)` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer values between each pair of consecutive offsets."""
    return np.diff(counts_to_offsets(values)[offsets])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting `values` at `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


@dataclass(frozen=True)
class TextSpans:
    """Ordered text spans, such as words or lines, with their byte ranges, hashes and per-text offsets."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of spans in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each span."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @property
    def remaining(self) -> np.ndarray:
        """The number of spans from each span to the end of its text, inclusive."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self.hashes))

    def ngrams(self, length: int) -> np.ndarray:
        """Hash the n-gram starting at each span. Results are only valid where `remaining` is at least `length`."""
        hashes = self.hashes
        for shift in range(1, length):
            hashes = extend_rolling_hashes(hashes, np.roll(self.hashes, -shift))
        return mix_hash(hashes)


@dataclass(frozen=True)
class TextBuffer:
    """The concatenated bytes of a batch of texts, with the offsets of the text boundaries."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = False) -> Self:
        """Build a buffer from non-null Arrow strings. `lower` lowercases ASCII letters only."""
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        content = data[offsets[0] : offsets[-1]].to_pybytes()
        return cls(content.lower() if lower else content, offsets - offsets[0])

    def mask(self, class_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that match a table from `build_byte_class_table`."""
        return np.frombuffer(self.data.translate(class_table), bool)

    def words(self, class_table: bytes = NOT_SPACE) -> TextSpans:
        """Tokenize each text into maximal runs of bytes that match a table from `build_byte_class_table`."""
        in_word = self.mask(class_table)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[self.offsets] = False
        return self.slices(
            np.flatnonzero(in_word & ~continues_word[:-1]),
            np.flatnonzero(in_word & ~continues_word[1:]) + 1,
        )

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> TextSpans:
        """Build spans from ascending, non-empty byte ranges, hashing each in 8-byte blocks."""
        uint64_windows = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=(1,)
        )
        lengths = ends - starts
        hashes = mix_hash(
            (uint64_windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.astype(np.uint64) * _GOLDEN_RATIO_64
        )

        long_spans = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_spans] - 1) // 8
        span_indices = np.repeat(long_spans, tail_counts)
        byte_offsets = 8 * concat_ranges(1, tail_counts)
        tail_blocks = (
            uint64_windows[starts[span_indices] + byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[span_indices] - byte_offsets, 8)]
        )
        tail_hashes = np.add.reduceat(
            mix_hash(tail_blocks - byte_offsets.astype(np.uint64) * _GOLDEN_RATIO_64),
            counts_to_offsets(tail_counts)[:-1],
        )
        hashes[long_spans] = mix_hash(hashes[long_spans] + tail_hashes)
        return TextSpans(starts, ends, hashes, np.searchsorted(starts, self.offsets))
