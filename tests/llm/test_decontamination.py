"""Tests that winnowing finds exactly the same contaminated n-grams as a brute-force comparison."""

import hashlib
import random
import re
from collections import defaultdict

import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_df,
    sorted_rows,
    generate_text,
    with_conflicting_columns,
)
from tillmark.llm import queries
from tillmark.llm.decontamination import drop_contaminated, find_contamination, winnow
from tillmark.llm.words import TextBuffer

_BENCHMARK_SCHEMA = "item_id long, text string"


def _split_words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def _brute_force_contamination(rows, items):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = _split_words(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            item_ids_by_ngram[words[start : start + 10]].add(item_id)
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text in rows:
        words = _split_words(text)
        matched_positions = set()
        matched_item_ids = set()
        for ngram_size in ngram_sizes:
            for start in range(len(words) - ngram_size + 1):
                if item_ids := item_ids_by_ngram.get(words[start : start + ngram_size]):
                    matched_positions.update(range(start, start + ngram_size))
                    matched_item_ids |= item_ids
        yield doc_id, len(words), len(matched_positions), sorted(
            matched_item_ids - {None}
        )


def test_contamination_report_matches_brute_force_on_sample_corpus(
    spark, corpus_dir, sample_rows, read_rows
):
    expected = [
        (
            doc_id,
            num_words,
            num_hits,
            len(ids),
            hashlib.sha256(",".join(sorted(map(str, ids))).encode()).hexdigest(),
            num_hits > 0,
        )
        for doc_id, num_words, num_hits, ids in _brute_force_contamination(
            sample_rows, read_rows("benchmark", "item_id", "text")
        )
    ]
    assert any(row[-1] for row in expected)
    assert sorted_rows(queries.contamination_report(spark, corpus_dir)) == sorted_rows(
        expected
    )


@pytest.mark.parametrize("filter_bits", [1, 1 << 20])
def test_ties_short_items_and_edge_cases_match_brute_force_for_any_filter_size(
    spark, as_on_a_cluster, filter_bits
):
    rng = random.Random(5)
    items = [(n, " ".join(rng.choices("ab", k=n))) for n in range(6, 30)]
    items += [
        (1, "ONE!"),
        (2, "few, words"),
        (2, "used twice"),
        (None, "without any id"),
        (3, None),
        (4, "?!"),
    ]
    items += [(5, generate_text(7, 90_000)[-300:])]
    rows = EDGE_CASE_ROWS + [
        (n, "-".join(rng.choices("aAbbc", k=n))) for n in range(120)
    ]
    docs = with_conflicting_columns(create_df(spark, rows), "item_id", "n_hit")
    result = find_contamination(
        docs,
        with_conflicting_columns(create_df(spark, items, _BENCHMARK_SCHEMA)),
        filter_bits=filter_bits,
    )
    assert sorted_rows(result.drop("spans")) == sorted_rows(
        _brute_force_contamination(rows, items)
    )


def test_detects_all_ten_word_overlaps_and_ignores_nine_word_overlaps(spark):
    item_words = generate_text(1, 40).split()
    rows = [
        (
            100 * ngram_size + start,
            " ".join(["before", *item_words[start : start + ngram_size], "after"]),
        )
        for ngram_size in (9, 10)
        for start in range(31)
    ]
    result = find_contamination(
        create_df(spark, rows),
        create_df(spark, [(1, " ".join(item_words))], _BENCHMARK_SCHEMA),
    ).collect()
    assert all(
        list(map(tuple, row.spans)) == [(1, 11)] * (row.doc_id >= 1000)
        for row in result
    )


def test_winnowing_selects_one_third_of_ngrams():
    positions, _ = winnow(TextBuffer.of(pa.array([generate_text(2, 9000)])).words(), 10)
    assert len(positions) == pytest.approx(3000, rel=0.05)


def test_drop_contaminated_filters_each_row_independently(spark):
    docs = with_conflicting_columns(create_df(spark, EDGE_CASE_ROWS))
    clean_df = drop_contaminated(
        docs,
        create_df(spark, [(1, "used twice"), (2, "without any id")], _BENCHMARK_SCHEMA),
    )
    assert clean_df.dtypes == docs.dtypes
    expected = [
        row
        for row in EDGE_CASE_ROWS
        if row[1] not in ("an id that is used twice", "a text without any id")
    ]
    assert sorted_rows(clean_df.select("doc_id", "text")) == sorted_rows(expected)


def test_empty_tables_produce_no_matches(spark):
    assert (
        find_contamination(
            create_df(spark, []), create_df(spark, [(1, "word")], _BENCHMARK_SCHEMA)
        ).count()
        == 0
    )
    result = find_contamination(
        create_df(spark, [(1, "word")]), create_df(spark, [], _BENCHMARK_SCHEMA)
    )
    assert sorted_rows(result) == [(1, 1, [], 0, [])]
