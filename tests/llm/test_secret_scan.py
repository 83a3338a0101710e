"""Tests that the secret scan matches a regex reference and distinguishes examples from live credentials.

All credentials in this file are synthetic.
"""

import hashlib
import random
import re

from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_df,
    sorted_rows,
    with_conflicting_columns,
)
from tillmark.llm import queries
from tillmark.llm.secret_scan import OwnershipConfig, find_secrets, redact_secrets
from tillmark.llm.spans import span_report

_DOCS_WITH_SOURCE_SCHEMA = "doc_id long, text string, source string"
_BASE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}


def _expected_report(doc_id, text):
    spans = sorted(
        (match.start(), pattern_index, kind, match.end())
        for pattern_index, (kind, (pattern, group, min_length)) in enumerate(
            _BASE_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in spans
    )
    counts = [sum(span[2] == kind for span in spans) for kind in _BASE_PATTERNS]
    return (
        doc_id,
        *counts,
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


def test_secret_report_matches_regex_on_sample_corpus(spark, corpus_dir, sample_rows):
    expected = sorted_rows(_expected_report(*row) for row in sample_rows)
    assert sorted_rows(queries.secret_report(spark, corpus_dir)) == expected


def test_base_spans_match_regex_on_edge_cases_and_dense_matches(spark, as_on_a_cluster):
    rng = random.Random(2)
    fragments = ["token=", "PassWord' : '", "api_key = ", "APIKEY:", "toKen=", "AKIA"]
    fragments += ["Q7ZP3XW", "0a1b2c3d", "f", " ", "😀", "\n"]
    rows = EDGE_CASE_ROWS + [
        (n % 250, "".join(rng.choices(fragments, k=30))) for n in range(300)
    ]
    rows += [
        (900, "0123456789abcdef " * 5000),
        (901, "c" * 100_000),
        rows[-1],
        (None, rows[-2][1]),
    ]
    docs = with_conflicting_columns(
        create_df(spark, [(*row, None) for row in rows], _DOCS_WITH_SOURCE_SCHEMA),
        "owner",
        "matches",
        "rule",
    )
    report = span_report(find_secrets(docs), list(_BASE_PATTERNS)).drop("spans")
    assert sorted_rows(report) == sorted_rows(
        _expected_report(*row)[:-1] for row in rows
    )


def test_ownership_separates_examples_from_live_credentials(spark):
    tutorial_token = "ghp_" + "mAde7Up0" * 3
    leaked_token = "ghp_" + "n0tRea1x" * 3
    shared_token = "token=" + "Inv3nted" * 2
    rows = [(n, f"{tutorial_token} {shared_token}", f"owner{n}") for n in range(3)]
    rows += [(n, f"é {leaked_token}", "careless") for n in range(10, 50)]
    rows += [
        (
            50,
            "password: your_password_here, see a/long/path/to/SomeClassName2/in/a/project",
            "writer",
        )
    ]
    rows += [(51, "db://admin:m4de-Up-pw@host qZ3xK9vB2mN7cL5wR8tY1uP4", "admin")]
    spans_by_doc = {
        row.doc_id: [
            (span.kind, span.start, span.verdict, span.n_repositories, span.n_owners)
            for span in row.spans
        ]
        for row in find_secrets(
            create_df(spark, rows, _DOCS_WITH_SOURCE_SCHEMA)
        ).collect()
    }
    assert spans_by_doc[0] == [("assign", 29, "example", 3, 3)]
    assert spans_by_doc[10] == [("vendor", 2, "live", 40, 1)]
    assert spans_by_doc[50] == [("assign", 0, "placeholder", 1, 1)]
    assert spans_by_doc[51] == [("url", 2, "live", 1, 1), ("opaque", 27, "live", 1, 1)]


def test_secret_with_two_owners_is_example_only_if_in_many_repositories(spark):
    rows = [
        (n, "secret=" + "Inv3nted" * 2, f"owner{n % 2}", n // 10) for n in range(30)
    ]
    docs = create_df(spark, rows, f"{_DOCS_WITH_SOURCE_SCHEMA}, project long")

    def collect_verdicts(repository_col):
        spans_df = find_secrets(
            docs, OwnershipConfig(repository=repository_col)
        ).select(F.inline("spans"))
        return sorted_rows(spans_df.select("verdict", "n_repositories").distinct())

    assert collect_verdicts("project") == [("live", 6)] and collect_verdicts(
        "doc_id"
    ) == [("example", 30)]


def test_redaction_masks_secrets_and_preserves_other_data(spark):
    secret = '😀 token = "00112233445566778899aabb" and AKIA' + "MADEUP" * 3
    rows = [*EDGE_CASE_ROWS, (1, secret), (1, secret), (-6, secret), (None, secret)]
    docs = with_conflicting_columns(
        create_df(spark, [(*row, "a") for row in rows], _DOCS_WITH_SOURCE_SCHEMA)
    )
    docs = docs.withColumn("n_chars", F.length("text").cast("long"))
    redacted = redact_secrets(docs)
    expected_texts = [
        (doc_id, '😀 [REDACTED]" and [REDACTED]' if text == secret else text)
        for doc_id, text in rows
    ]
    expected = [
        (doc_id, text, None if text is None else len(text), "extra")
        for doc_id, text in expected_texts
    ]
    assert redacted.dtypes == docs.dtypes
    assert sorted_rows(
        redacted.select("doc_id", "text", "n_chars", "spans")
    ) == sorted_rows(expected)


def test_redaction_handles_varied_offsets_and_large_span_counts(spark):
    rng = random.Random(0)
    gaps = [
        "".join(rng.choices(" \n\ré😀", k=rng.choice([1, 2, 30])))
        for _ in range(20_000)
    ]
    layouts = [
        gaps,
        ["", "é😀" * 5_000, ""],
        *(["😀" * offset, "\n" * (offset % 2)] for offset in range(490, 530)),
    ]
    docs = create_df(
        spark,
        [(n, "0123456789abcdef".join(gaps), "a") for n, gaps in enumerate(layouts)],
        _DOCS_WITH_SOURCE_SCHEMA,
    )
    expected = [(n, "[REDACTED]".join(gaps)) for n, gaps in enumerate(layouts)]
    assert sorted_rows(redact_secrets(docs).select("doc_id", "text")) == sorted_rows(
        expected
    )


def test_empty_input_returns_no_rows(spark):
    docs = create_df(spark, [], _DOCS_WITH_SOURCE_SCHEMA)
    assert find_secrets(docs).count() == redact_secrets(docs).count() == 0
