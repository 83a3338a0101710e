"""Tests that corpus queries expressible in SQL match brute-force reference queries in DuckDB."""

import pytest

from tests.comparing import assert_same_tables, run_sql
from tillmark.llm import queries


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(
            queries.near_duplicate_components,
            queries.NEAR_DUPLICATE_COMPONENTS_SQL,
            id="near duplicates",
        ),
        pytest.param(
            queries.contamination_report,
            queries.CONTAMINATION_REPORT_SQL,
            id="contamination",
        ),
    ],
)
def test_query_matches_reference_sql_on_sample_corpus(
    spark, corpus_dir, query, statement
):
    assert_same_tables(
        query(spark, corpus_dir).toArrow(), run_sql(statement, corpus_dir)
    )
