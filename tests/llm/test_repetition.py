"""Tests that repetition metrics match a reference implementation and that the rules retain high-quality text."""

import random
import re
from collections import Counter

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_df,
    sorted_rows,
    generate_text,
    with_conflicting_columns,
)
from tillmark.llm import queries
from tillmark.llm.repetition import RepetitionRules, apply_repetition_rules

_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _reference_repetition_metrics(doc_id, text, rules=RepetitionRules()):
    text = text or ""
    words = _WORD.findall(text)
    line_counts = Counter(line for line in text.split("\n") if _WORD.search(line))
    num_chars = sum(map(len, words))

    def find_repeated_positions(ngram_size, skip_occurrences):
        starts_by_ngram = {}
        for start in range(len(words) - ngram_size + 1):
            starts_by_ngram.setdefault(
                tuple(words[start : start + ngram_size]), []
            ).append(start)
        starts = [
            start
            for occurrences in starts_by_ngram.values()
            if len(occurrences) > 1
            for start in occurrences[skip_occurrences:]
        ]
        return {start + offset for start in starts for offset in range(ngram_size)}

    repeated_char_counts = [
        sum(
            len("".join(_WORD.findall(line))) * (count - 1)
            for line, count in line_counts.items()
        )
    ]
    repeated_char_counts += [
        sum(len(words[i]) for i in find_repeated_positions(ngram_size, 1))
        for ngram_size in rules.ngram_coverage
    ]
    coverage_ratios = [count / max(num_chars, 1) for count in repeated_char_counts]
    num_repeated_words = len(find_repeated_positions(8, 0))
    base_failed = len(words) < 20 or 100 * num_repeated_words > 30 * len(words)
    passed = not base_failed and all(
        map(
            float.__le__,
            coverage_ratios,
            [rules.line_coverage, *rules.ngram_coverage.values()],
        )
    )
    num_symbols = len(re.findall(r"[#*$%&|<>]", text))
    return (
        doc_id,
        len(words),
        num_chars,
        num_symbols,
        line_counts.total() - len(line_counts),
        num_repeated_words,
        *coverage_ratios,
        base_failed,
        passed,
    )


def test_metrics_match_reference_on_sample_corpus(spark, corpus_dir, sample_rows):
    columns = apply_repetition_rules(create_df(spark, [])).columns
    result = queries.repetition_report(spark, corpus_dir).select(columns)
    assert sorted_rows(result) == sorted_rows(
        _reference_repetition_metrics(*row) for row in sample_rows
    )


def test_metrics_match_reference_on_edge_case_and_highly_repetitive_rows(spark):
    rng = random.Random(3)
    fragments = ["a ", "a ", "é# ", "b\n", "\n", " \n", "a\r\n"]
    rows = (
        EDGE_CASE_ROWS
        + [(n, "".join(rng.choices(fragments, k=n))) for n in range(150)]
        + [(200, "z " * 9), (201, "z " * 8)]
    )
    result = apply_repetition_rules(
        with_conflicting_columns(create_df(spark, rows), "kept", "n_words")
    )
    assert sorted_rows(result) == sorted_rows(
        _reference_repetition_metrics(*row) for row in rows
    )


def test_coverage_rules_reject_repetition_missed_by_base_rules(spark):
    repeated_ngrams = " ".join(
        f"buy cheap watches now {generate_text(n, 1)}" for n in range(20)
    )
    repeated_lines = "\n".join(
        f"{generate_text(n, 1)}\nadvertisement" for n in range(20)
    )
    rows = [
        (1, generate_text(1, 100)),
        (2, repeated_ngrams),
        (3, repeated_lines),
        (4, generate_text(4, 19)),
        (5, generate_text(5, 20)),
    ]
    result = apply_repetition_rules(create_df(spark, rows)).select(
        "doc_id", "base_failed", "kept"
    )
    expected = [
        (1, False, True),
        (2, False, False),
        (3, False, False),
        (4, True, False),
        (5, False, True),
    ]
    assert sorted_rows(result) == expected


def test_retains_high_quality_documents_that_pass_base_rules(
    spark, corpus_dir, read_rows
):
    high_quality_ids = {
        doc_id
        for doc_id, quality in read_rows("labels", "doc_id", "quality")
        if quality
    }
    base_passed_rows = (
        queries.repetition_report(spark, corpus_dir).where("not base_failed").collect()
    )
    kept_flags = [
        row.kept for row in base_passed_rows if row.doc_id in high_quality_ids
    ]
    assert sum(kept_flags) >= 0.99 * len(kept_flags)


def test_empty_table_produces_no_metrics(spark):
    assert apply_repetition_rules(create_df(spark, [])).count() == 0
