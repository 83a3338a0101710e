"""Tests for PII detection: rule parity with reference regexes, tagger numerics, and recall beyond the rules.

All addresses and numbers in this file are synthetic test data.
"""

import hashlib
import itertools
import re
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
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
from tillmark.llm import lstm, pii, queries
from tillmark.llm.pii_rules import KINDS, find_rule_spans
from tillmark.llm.spans import span_report
from tillmark.llm.tagger import Tagger
from tillmark.sources.tables import read_table

_FRAGMENTS = [
    *"@.-_+( aé",
    "b.c",
    "@d.e",
    "0",
    "25",
    "256",
    "0007",
    ".1.2",
    "4111",
    "1111" * 3,
]


def _extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def _passes_luhn(digits):
    return (
        sum(
            (2 * digit - 9 * (digit > 4)) if i % 2 else digit
            for i, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


_BASE_RULES = [
    (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 12 <= len(_extract_digits(value)) <= 19
        and _passes_luhn(_extract_digits(value)),
    ),
    (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(_extract_digits(value)) <= 15,
    ),
]


def _reference_spans(text):
    if not re.search("[0-9@]", text or ""):
        return []
    candidates = (
        (kind, match, is_valid)
        for kind, (regex, is_valid) in enumerate(_BASE_RULES)
        for match in re.finditer(regex, text)
    )
    return sorted(
        (match.start(), kind, match.end())
        for kind, match, is_valid in candidates
        if is_valid(match[0])
    )


def _expected_report(doc_id, text):
    spans = _reference_spans(text)
    serialized_spans = ",".join(
        f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans
    )
    counts = [sum(span[1] == kind for span in spans) for kind in range(4)]
    return (
        doc_id,
        *counts,
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


@pytest.fixture(scope="module")
def tagger(spark, corpus_dir):
    return pii.train_tagger(
        pii.label_by_rules(
            read_table(spark, corpus_dir, "documents").where("doc_id % 2 = 0")
        )
    )


def _make_tiny_tagger(rng):
    return Tagger(
        *(
            weights + rng.normal(0, 0.5, weights.shape)
            for weights in Tagger.untrained(1, 3, rng)
        )
    )


def _path_scores(model, emissions):
    steps = range(len(emissions))
    paths = [
        path
        for path in itertools.product(range(3), repeat=len(steps))
        if (0, 2) not in itertools.pairwise(path)
    ]
    return {
        path: emissions[steps, path].sum()
        + model.transitions[path[:-1], path[1:]].sum()
        for path in paths
    }


@settings(max_examples=2000, deadline=None)
@given(st.lists(st.sampled_from(_FRAGMENTS)).map("".join))
def test_linear_time_rules_match_reference_regexes(text):
    assert find_rule_spans(text) == _reference_spans(text)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = _make_tiny_tagger(rng)
    symbols = rng.integers(0, 4, (6, 2))
    tags = np.array([[0, 1, 2, 2, 0, 1], [1, 1, 2, 0, 0, 0]]).T
    for weights, gradient in zip(model, model.loss_and_gradients(symbols, tags)[1]):
        step = 1e-6 * rng.normal(size=weights.shape)
        weights += step
        loss_plus = model.loss_and_gradients(symbols, tags)[0]
        weights -= 2 * step
        loss_minus = model.loss_and_gradients(symbols, tags)[0]
        weights += step
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-5
        )


def test_crf_loss_and_viterbi_paths_match_brute_force():
    rng = np.random.default_rng(1)
    model = _make_tiny_tagger(rng)
    lengths = np.array([4, 6, 2, 8] * 5)
    emissions = rng.normal(0, 2, (lengths.sum(), 3))
    starts = np.cumsum(lengths) - lengths
    best_paths = model._best_paths(
        emissions.reshape(-1, 2, 3), np.isin(range(0, len(emissions), 2), starts)
    ).ravel()
    for start, length in zip(starts, lengths):
        sequence_emissions = emissions[start : start + length]
        path = best_paths[start : start + length]
        scores = _path_scores(model, sequence_emissions)
        scores_with_start = {
            tags: score + model.transitions[0, tags[0]]
            for tags, score in scores.items()
            if tags[0] != 2
        }
        assert tuple(path) == max(scores_with_start, key=scores_with_start.get)
        loss = np.logaddexp.reduce(list(scores.values())) - scores[tuple(path)]
        assert model._crf(sequence_emissions[:, None], path[:, None])[
            0
        ] == pytest.approx(loss)


def test_inference_scores_match_training_forward_pass():
    rng = np.random.default_rng(2)
    model = _make_tiny_tagger(rng)
    symbols = rng.integers(0, 129, (96, 7))
    assert model._scores(symbols) == pytest.approx(
        model._states(symbols, []) @ model.output, abs=1e-4
    )


def test_inference_sessions_are_cached_until_weights_change():
    rng = np.random.default_rng(5)
    model = _make_tiny_tagger(rng)
    lstm._create_session.cache_clear()
    for expected_misses in (2, 4):
        for symbols in (
            rng.integers(0, 129, (96, num_windows)) for num_windows in (1, 70, 5)
        ):
            assert model._scores(symbols) == pytest.approx(
                model._states(symbols, []) @ model.output, abs=1e-4
            )
        assert lstm._create_session.cache_info().misses == expected_misses
        model.recurrent[:] /= 2


def test_viterbi_paths_are_independent_of_segmentation():
    rng = np.random.default_rng(3)
    model = _make_tiny_tagger(rng)
    emissions = rng.normal(0, 0.3, (960, 3))
    unsegmented, segmented = (
        model._best_paths(emissions.reshape(n, -1, 3), np.arange(n) == 0)
        for n in (1, 20)
    )
    assert unsegmented.ravel().tolist() == segmented.ravel().tolist()


def _reference_tags(model, text):
    """Compute the weighted average of overlapping window scores, then run Viterbi decoding on the full text."""
    symbols = pii.encode_symbols(text.ljust(48 * max(-(-len(text) // 48), 2)))
    score_sum = np.zeros((len(symbols), len(model.transitions)))
    weight_sum = np.zeros((len(symbols), 1))
    position_weights = np.minimum(np.arange(1, 97), np.arange(96, 0, -1))[:, None]
    for window in (
        slice(start, start + 96) for start in range(0, len(symbols) - 48, 48)
    ):
        score_sum[window] += position_weights * (
            model._states(symbols[window, None], [])[:, 0] @ model.output
        )
        weight_sum[window] += position_weights
    return model._best_paths((score_sum / weight_sum)[None], np.array([True]))[
        0, : len(text)
    ].tolist()


def test_viterbi_runs_only_near_candidate_spans_and_matches_reference(
    tagger, monkeypatch
):
    # These values are synthetic.
    values = [
        "(415) 555-0132",
        "jane@example.com",
        "10[.]0[.]12[.]7",
        "4111 1111 1111 1111",
    ]
    texts = [
        "",
        *values,
        *(
            f"{generate_text(n, 90 + n)} {values[n % 4]} {generate_text(n, n % 3 * 40)}"
            for n in range(30)
        ),
    ]
    expected = [_reference_tags(tagger, text) for text in texts]
    original_best_paths = Tagger._best_paths
    segment_counts = []
    monkeypatch.setattr(
        Tagger,
        "_best_paths",
        lambda *args: segment_counts.append(len(args[1])) or original_best_paths(*args),
    )
    assert [tags.tolist() for tags in tagger.tag(texts)] == expected
    assert 0 < 48 * sum(segment_counts) < sum(map(len, texts)) / 2


@pytest.mark.parametrize("staying_outside", [0, 0.5, 1, 2, 4])
def test_low_confidence_tagger_matches_reference(staying_outside):
    model = _make_tiny_tagger(np.random.default_rng(4))
    texts = [generate_text(i, 9 * i) for i in range(12)]
    model.transitions[0, 0] += staying_outside
    assert [tags.tolist() for tags in model.tag(texts)] == [
        _reference_tags(model, text) for text in texts
    ]


def test_tagger_recovers_rule_spans_on_holdout_documents(tagger, sample_rows):
    texts = [
        text for doc_id, text in sample_rows if doc_id % 2 and _reference_spans(text)
    ]
    predicted = {
        (i, span)
        for i, tags in enumerate(tagger.tag(texts))
        for span in pii._decode_spans(tags, 0)
    }
    expected = {
        (i, span) for i, text in enumerate(texts) for span in _reference_spans(text)
    }
    assert len(predicted & expected) >= 0.9 * max(len(expected), len(predicted)) > 20


def test_detects_alternate_formats_at_any_window_offset(spark, tagger):
    values = {
        "phone": "(415) 555-0132",
        "email": "jane [at] example [dot] com",
        "ip": "10[.]0[.]12[.]7",
    }
    values |= {"card": "4111.1111.1111.1111", None: "on 2021-03-04 for $1,299.00"}
    cases = [
        (*pair, f"{'7 or ' * shift}{generate_text(shift, 2)} ")
        for pair in values.items()
        for shift in range(48)
    ]
    docs = create_df(
        spark,
        [
            (doc_id, f"{prefix}{value} {generate_text(doc_id, 9)}")
            for doc_id, (_, value, prefix) in enumerate(cases)
        ],
    )
    actual = {
        row.doc_id: list(map(tuple, row.spans))
        for row in pii.find_personal_data(docs, tagger).collect()
    }
    expected = [
        [(kind, len(prefix), len(prefix + value), False)] if kind else []
        for kind, value, prefix in cases
    ]
    assert (
        np.mean([actual[doc_id] == spans for doc_id, spans in enumerate(expected)])
        >= 0.95
    )


@pytest.mark.parametrize(
    ("kind", "value"),
    [
        ("email", "jane at example dot com"),
        ("ip", "one nine two dot zero dot two dot seven"),
        ("card", "Four" + " one" * 15),
        ("phone", "four one five five five five zero one three two"),
    ],
)
def test_detects_spelled_out_pii_in_text_without_digits_or_at_signs(
    spark, tagger, kind, value
):
    prefixes = [f"{generate_text(doc_id, 20 + doc_id)} " for doc_id in range(48)]
    docs = create_df(
        spark,
        [
            (doc_id, f"{prefix}{value} {generate_text(doc_id, 20)}")
            for doc_id, prefix in enumerate(prefixes)
        ],
    )
    actual = {
        row.doc_id: list(map(tuple, row.spans))
        for row in pii.find_personal_data(docs, tagger).collect()
    }
    expected = [
        [(kind, len(prefix), len(prefix + value), False)] for prefix in prefixes
    ]
    assert actual == dict(enumerate(expected))


def test_tagger_receives_full_text_of_every_document(tagger):
    texts = [
        generate_text(1, 100),
        f"{generate_text(2, 100)} 7 {generate_text(3, 100)}",
        "",
    ]
    tagger_spy = Mock(wraps=tagger)
    pii._detect_spans(pa.array(texts), tagger_spy)
    tagger_spy.tag.assert_called_once_with(texts)


def test_sample_corpus_report_matches_base_rule_spans(spark, corpus_dir, sample_rows):
    expected = sorted_rows(_expected_report(*row) for row in sample_rows)
    assert sorted_rows(queries.personal_data_report(spark, corpus_dir)) == expected


def test_edge_case_and_pii_dense_rows_retain_base_rule_spans(spark, tagger):
    rows = EDGE_CASE_ROWS + [
        (1, "😀 a@example.org +1 415 555 0132 8, 192.0.2.1"),
        (None, "@"),
        (2, "é 192.0.2.7 " * 3000),
    ]
    spans_df = pii.find_personal_data(
        with_conflicting_columns(create_df(spark, rows), "base"), tagger
    )
    assert sorted_rows(span_report(spans_df, KINDS).drop("spans")) == sorted_rows(
        _expected_report(*row)[:-1] for row in rows
    )


def test_rules_scan_long_character_runs_in_linear_time():
    assert (
        find_rule_spans(
            "a" * 10**6 + "@ " + "9" * 10**6 + ".1.1.1 " + "1" * 10**6 + " @" * 10**5
        )
        == []
    )


def test_training_and_detection_handle_empty_table(spark):
    docs = create_df(spark, [])
    assert (
        pii.find_personal_data(
            docs,
            pii.train_tagger(pii.label_by_rules(docs), pii.TrainingConfig(steps=2)),
        ).count()
        == 0
    )


def test_windows_do_not_cross_document_boundaries(monkeypatch):
    model = _make_tiny_tagger(np.random.default_rng(6))
    texts = [generate_text(i, 60)[: 90 + i % 2 * 50] for i in range(20)]
    original_scores = Tagger._scores
    window_counts = []
    monkeypatch.setattr("tillmark.llm.tagger._WINDOWS_AT_ONCE", 4)
    monkeypatch.setattr(
        Tagger,
        "_scores",
        lambda *args: window_counts.append(args[1].shape[1]) or original_scores(*args),
    )
    assert [tags.tolist() for tags in model.tag(texts)] == [
        _reference_tags(model, text) for text in texts
    ]
    assert sum(window_counts) == 30
