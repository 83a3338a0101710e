"""Tests that sequence packing preserves all tokens, respects capacity and leaves little unused space."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_df,
    sorted_rows,
    generate_text,
    with_conflicting_columns,
)
from tillmark.llm import packing, queries

_PIECES_SCHEMA = "doc_id long, piece int, length long"


def _expected_pieces(rows, encode, capacity=2048):
    for doc_id, text in rows:
        token_ids = np.array([*encode(text), 0], "<u4")
        ends = range(
            len(token_ids) % capacity or capacity, len(token_ids) + 1, capacity
        )
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, piece_index, start, end - start, zlib.crc32(
                token_ids[start:end].tobytes()
            )


def _sequence_sizes(packed_rows, capacity=2048):
    """Return each sequence's token count, asserting that its pieces are contiguous and within capacity."""
    token_counts = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == token_counts[row.sequence_id]
        token_counts[row.sequence_id] += row.length
    assert max(token_counts.values()) <= capacity
    return list(token_counts.values())


def test_best_two_fit_replaces_shortest_piece_with_better_fitting_pair():
    # Greedy packing alone would produce 5 + 4, 4 + 3 + 2 and 2.
    plan = list(packing.best_two_fit({5: 1, 4: 2, 3: 1, 2: 2}, 10))
    assert plan == [(Counter([5, 3, 2]), 1), (Counter([4, 4, 2]), 1)]


def test_best_two_fit_does_not_pair_piece_with_itself():
    assert [pattern for pattern, _ in packing.best_two_fit({6: 1, 3: 1, 2: 1}, 10)] == [
        Counter([6, 3]),
        Counter([2]),
    ]


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 50), st.integers(1, 3) | st.integers(1, 10**12)))
def test_plan_uses_each_piece_exactly_once(histogram):
    used_counts = Counter()
    for pattern, repeats in packing.best_two_fit(histogram, 50):
        assert repeats > 0 and sum(pattern.elements()) <= 50
        used_counts.update(
            {length: count * repeats for length, count in pattern.items()}
        )
    assert used_counts == histogram


def test_plan_size_is_bounded_for_a_trillion_pieces():
    rng = random.Random(1)
    plan = list(
        packing.best_two_fit(
            {length: rng.randint(1, 10**9) for length in range(1, 2049)}, 2048
        )
    )
    assert len(plan) < 3 * 2048


def test_sample_corpus_packs_into_minimum_number_of_sequences(
    spark, corpus_dir, sample_rows, encode
):
    packed_rows = queries.packed_pieces(spark, corpus_dir).collect()
    assert sorted_rows(row[:5] for row in packed_rows) == sorted_rows(
        _expected_pieces(sample_rows, encode)
    )
    sizes = _sequence_sizes(packed_rows)
    assert len(sizes) == -(-sum(sizes) // 2048)


def test_packing_preserves_tokens_for_edge_cases_and_boundary_lengths(spark, encode):
    rows = EDGE_CASE_ROWS + [
        (count, " a" * count) for count in (2046, 2047, 2048, 4095, 4096)
    ]
    packed_rows = packing.packing_manifest(
        with_conflicting_columns(create_df(spark, rows), "piece", "offset", "ids")
    ).collect()
    assert sorted_rows(row[:5] for row in packed_rows) == sorted_rows(
        _expected_pieces(rows, encode)
    )
    _sequence_sizes(packed_rows)


def test_documents_round_trip_through_assembled_sequences(spark, encode):
    rows = [(n, generate_text(n, n)) for n in range(40)]
    packed_df = packing.pack(
        packing.split_into_pieces(create_df(spark, rows), capacity=64), capacity=64
    )
    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(packed_df).collect()
    }
    recovered = defaultdict(list)
    for row in sorted(packed_df.collect(), key=lambda row: row.piece):
        sequence = sequences[row.sequence_id]
        assert (row.doc_id, row.offset) in zip(sequence.doc_ids, sequence.offsets)
        recovered[row.doc_id] += np.frombuffer(sequence.ids, "<u4")[
            row.offset : row.offset + row.length
        ].tolist()
    assert recovered == {doc_id: [*encode(text), 0] for doc_id, text in rows}


def test_packing_skewed_lengths_is_independent_of_partitioning(spark, as_on_a_cluster):
    pieces_df = create_df(
        spark,
        [(n, 0, 30 if n % 2 else n % 97 + 1) for n in range(3000)],
        _PIECES_SCHEMA,
    )
    packed_rows = packing.pack(pieces_df, 100).collect()
    assert sorted_rows(packed_rows) == sorted_rows(
        packing.pack(pieces_df.repartition(7), 100)
    )
    assert (
        len(_sequence_sizes(packed_rows, 100))
        < 1.07 * sum(row.length for row in packed_rows) / 100
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_pack_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 to 10 tokens"):
        packing.pack(create_df(spark, [(1, 0, 5), (2, 0, length)], _PIECES_SCHEMA), 10)


def test_empty_table_produces_empty_manifest(spark):
    assert packing.packing_manifest(create_df(spark, [])).count() == 0
