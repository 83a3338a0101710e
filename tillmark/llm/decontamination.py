"""Benchmark decontamination by winnowing (Schleimer, Wilkerson and Aiken, 2003).

The fingerprint of a window of words is its minimum k-gram hash. Adjacent windows usually share it, so a text has far
fewer fingerprints than words, yet identical windows always have the same fingerprint at the same offset. Joining
documents to benchmark items on fingerprint and extending each match word by word therefore finds every shared window.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.llm.runtime import select_id_and_text, filter_by_keys, map_texts, row_key
from tillmark.llm.spans import merge_spans
from tillmark.llm.words import (
    TextSpans,
    TextBuffer,
    build_byte_class_table,
    to_list_array,
    counts_to_offsets,
    concat_ranges,
)
from tillmark.session import store

WINDOW_WORDS = 10

_WORD_BYTES = build_byte_class_table(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")

# `before` holds the hashes of the words preceding the k-gram, nearest first; `onward` holds those of the k-gram and
# the words after it. Both extend as far as any window containing the k-gram can.
_FINGERPRINTS_SCHEMA = (
    "n_words long, fingerprints array<struct<"
    "width: long, fingerprint: long, position: long, before: array<long>, onward: array<long>>>"
)


def _kgram_length(width: int | np.ndarray) -> int | np.ndarray:
    return width // 2 + 1


def winnow(words: TextSpans, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of the minimum k-grams of all `width`-word windows. Ties go to the rightmost."""
    kgram_hashes = words.ngrams(_kgram_length(width))
    min_hashes = kgram_hashes
    min_offsets = np.zeros(len(kgram_hashes), np.int32)
    for offset in range(1, width - _kgram_length(width) + 1):
        shifted_hashes = np.roll(kgram_hashes, -offset)
        min_offsets = np.maximum(
            min_offsets, (shifted_hashes <= min_hashes) * np.int32(offset)
        )
        min_hashes = np.minimum(min_hashes, shifted_hashes)
    window_starts = np.flatnonzero(words.remaining >= width)
    positions = window_starts + min_offsets[window_starts]
    positions = positions[np.diff(positions, prepend=-1) > 0]
    return positions, kgram_hashes[positions].view(np.int64)


def _fingerprint_columns(
    words: TextSpans, fingerprints: Sequence[tuple[int, np.ndarray, np.ndarray]]
) -> list:
    """Build the `_FINGERPRINTS_SCHEMA` columns from the positions and hashes selected for each window width."""
    tables = [
        np.column_stack([np.full(len(starts), width), starts, hashes])
        for width, starts, hashes in fingerprints
    ]
    table = np.concatenate([np.empty((0, 3), np.int64), *tables])
    width, start, fingerprint = np.ascontiguousarray(table[np.argsort(table[:, 1])].T)
    text_index = np.searchsorted(words.offsets, start, side="right") - 1
    position = start - words.offsets[text_index]
    hashes = words.hashes.view(np.int64)
    n_before = np.minimum(width - _kgram_length(width), position)
    n_onward = np.minimum(width, words.offsets[text_index + 1] - start)
    fields = {
        "width": width,
        "fingerprint": fingerprint,
        "position": position,
        "before": to_list_array(
            hashes[-concat_ranges(1 - start, n_before)], counts_to_offsets(n_before)
        ),
        "onward": to_list_array(
            hashes[concat_ranges(start, n_onward)], counts_to_offsets(n_onward)
        ),
    }
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return [words.counts, to_list_array(structs, np.searchsorted(start, words.offsets))]


def _item_fingerprints(benchmark: DataFrame, window: int) -> DataFrame:
    """Return one row per item fingerprint. Items shorter than `window` use their own length as the window width."""

    def compute_fingerprints(chunk: pa.Array) -> list:
        words = TextBuffer.of(chunk, lower=True).words(_WORD_BYTES)
        widths = np.repeat(np.minimum(words.counts, window), words.counts)
        fingerprints = []
        for width in np.unique(widths).tolist():
            positions, hashes = winnow(words, width)
            matches_width = widths[positions] == width
            fingerprints.append(
                (width, positions[matches_width], hashes[matches_width])
            )
        return _fingerprint_columns(words, fingerprints)

    items = map_texts(
        benchmark.select("item_id", F.col("text").cast("string")),
        compute_fingerprints,
        _FINGERPRINTS_SCHEMA,
    )
    return items.select("item_id", F.inline("fingerprints")).drop("position").distinct()


def _build_bloom_filter(items: DataFrame, n_bits: int) -> np.ndarray:
    """Build a fixed-size Bloom filter that sets one bit per item fingerprint."""
    bit_indices = items.select(F.pmod("fingerprint", F.lit(n_bits)).alias("bit"))
    by_cell = bit_indices.groupBy(F.expr("bit div 64").alias("cell"))
    bitmasks = by_cell.agg(
        F.expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits")
    ).toArrow()
    bitmap = np.zeros(n_bits // 64 + 1, np.int64)
    bitmap[bitmasks["cell"].to_numpy()] = bitmasks["bits"].to_numpy()
    return bitmap


def _document_fingerprints(
    docs: DataFrame, items: DataFrame, filter_bits: int
) -> DataFrame:
    """Return one row per document, keeping only the fingerprints that pass the benchmark's Bloom filter."""
    widths = [row.width for row in items.select("width").distinct().collect()]
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(items, filter_bits)
    )

    def compute_fingerprints(chunk: pa.Array) -> list:
        words = TextBuffer.of(chunk, lower=True).words(_WORD_BYTES)
        fingerprints = []
        for width in widths:
            positions, hashes = winnow(words, width)
            bit_indices = hashes % filter_bits
            might_match = (
                bloom_filter.value[bit_indices >> 6] >> (bit_indices & 63)
            ) & 1 == 1
            fingerprints.append((width, positions[might_match], hashes[might_match]))
        return _fingerprint_columns(words, fingerprints)

    return map_texts(
        select_id_and_text(docs).select(row_key().alias("row_key"), "text"),
        compute_fingerprints,
        _FINGERPRINTS_SCHEMA,
    )


def _match_length(side: str) -> Column:
    """Count the consecutive words that a document and an item share on one side of a fingerprint match."""
    is_equal = F.zip_with(
        f"doc.{side}",
        f"item.{side}",
        lambda doc_hash, item_hash: doc_hash.eqNullSafe(item_hash),
    )
    return F.array_position(F.array_append(is_equal, False), False) - 1


def _find_matching_spans(
    docs: DataFrame, benchmark: DataFrame, window: int, filter_bits: int
) -> tuple[DataFrame, DataFrame]:
    """Return each document's word count and the word spans that match at least one full window of an item."""
    items = store(_item_fingerprints(benchmark, window), "item-fingerprints")
    doc_fingerprints = store(
        _document_fingerprints(docs, items, filter_bits), "document-fingerprints"
    )
    exploded_fingerprints = doc_fingerprints.select(
        "row_key", F.inline("fingerprints")
    ).alias("doc")
    spans = exploded_fingerprints.join(
        items.alias("item"), ["width", "fingerprint"]
    ).select(
        "row_key",
        "item_id",
        "width",
        (F.col("position") - _match_length("before")).alias("start"),
        (F.col("position") + _match_length("onward")).alias("end"),
    )
    return doc_fingerprints.select("row_key", "n_words"), store(
        spans.where("end - start >= width"), "benchmark-hits"
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    filter_bits: int = 1 << 26,
) -> DataFrame:
    """Find all document spans that match `window` consecutive words of a benchmark item, or an entire shorter item.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each output row has `doc_id`,
    `n_words`, `spans` (matched ranges, as word indices), `n_hit` (matched word count) and the sorted `item_ids`.

    Only a Bloom filter of `filter_bits` bits is broadcast. It removes most fingerprints before the join, and a larger
    benchmark only raises its false positive rate. Null and empty texts have no words in either input. Every input row
    produces one output row, regardless of its id. Duplicate item ids are listed once, and items with a null id produce
    matches but are not listed.
    """
    word_counts, matches = _find_matching_spans(docs, benchmark, window, filter_bits)
    matched_items = matches.groupBy("row_key").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    contaminated = store(
        merge_spans(matches, "row_key").join(matched_items, "row_key"), "contaminated"
    )
    spans = F.coalesce("spans", F.array())
    return word_counts.join(contaminated, "row_key", "left").select(
        "row_key.doc_id",
        "n_words",
        spans.alias("spans"),
        F.aggregate(
            spans,
            F.lit(0).cast("long"),
            lambda total, span: total + span.end - span.start,
        ).alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    filter_bits: int = 1 << 26,
) -> DataFrame:
    """Drop rows in which `find_contamination` finds a match. All columns are preserved, as are rows without text."""
    _, matches = _find_matching_spans(docs, benchmark, window, filter_bits)
    return filter_by_keys(
        docs, store(matches.select("row_key").distinct(), "contaminated"), "left_anti"
    )
