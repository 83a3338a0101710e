"""Tests that each pipeline stage handles its injected bad records and leaves others unchanged. The credential is fake."""

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    replace_random_words,
    create_df,
    with_conflicting_columns,
)
from tillmark.session import store

_DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _create_documents_df(spark, rows):
    return create_df(
        spark,
        [
            (doc_id, text, None, "web", text and len(text) or None)
            for doc_id, text in rows
        ],
        _DOCUMENTS_SCHEMA,
    )


def _collect_stage_outputs(spark, docs, sf_dir):
    outputs = [docs]
    for name, stage in corpus_pipeline.STAGES:
        assert outputs[-1].dtypes == docs.dtypes
        outputs.append(store(stage(spark, outputs[-1], sf_dir), name))
    return [output.collect() for output in outputs[1:]]


@pytest.fixture(scope="module")
def packed(spark, corpus_dir):
    return corpus_pipeline.run(spark, corpus_dir).collect()


def test_pipeline_drops_low_quality_documents_and_packs_efficiently(packed, read_rows):
    retained_ids = {row.doc_id for row in packed}
    assert 700 < len(retained_ids) < 800
    assert not retained_ids & {
        doc_id
        for doc_id, quality in read_rows("labels", "doc_id", "quality")
        if not quality
    }
    assert (
        len({row.sequence_id for row in packed})
        <= 1.005 * sum(row.length for row in packed) / 2048 + 1
    )


def test_each_stage_handles_its_injected_records(
    spark, corpus_dir, sample_rows, packed, encode
):
    retained_ids = {row.doc_id for row in packed}
    clean_texts = [
        text
        for doc_id, text in sample_rows
        if doc_id in retained_ids and len(text) > 1500 and not set(text) & set("0123")
    ]
    benchmark_text = spark.read.parquet(f"{corpus_dir}/benchmark.parquet").first().text
    rows = list(enumerate(clean_texts[:20]))
    rows += [
        (20, clean_texts[20].replace(" ", "$$$ ")),
        (21, clean_texts[0]),
        (22, replace_random_words(clean_texts[1], 1, 1)),
    ]
    rows += [
        (23, f"{clean_texts[23]} {benchmark_text}"),
        (24, f"{clean_texts[24]} password=MadeUp4TheTest"),
    ]

    filtered, deduplicated, decontaminated, masked, pieces = _collect_stage_outputs(
        spark, _create_documents_df(spark, rows), corpus_dir
    )
    ids_by_stage = [
        sorted({row.doc_id for row in output})
        for output in (filtered, deduplicated, decontaminated, masked, pieces)
    ]
    assert ids_by_stage == [
        [*range(20), *injected_ids]
        for injected_ids in ([21, 22, 23, 24], [23, 24], [24], [24], [24])
    ]
    expected_texts = dict(rows[:20]) | {24: f"{clean_texts[24]} [REDACTED]"}
    assert {row.doc_id: row.text for row in masked} == expected_texts and all(
        row.n_chars == len(row.text) for row in masked
    )
    assert sum(row.length for row in pieces) == sum(
        len(encode(text)) + 1 for text in expected_texts.values()
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_all_stages_handle_edge_case_and_empty_tables(spark, corpus_dir, rows):
    *_, masked, pieces = _collect_stage_outputs(
        spark, with_conflicting_columns(_create_documents_df(spark, rows)), corpus_dir
    )
    assert sum(row.piece == 0 for row in pieces) == len(masked) == len(set(masked))
    assert {row[:2] for row in masked} <= set(rows) and bool(masked) == bool(rows)
