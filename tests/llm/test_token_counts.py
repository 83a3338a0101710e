"""Tests that cached tokenization exactly matches the tokenizer library's output on full texts."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_df,
    sorted_rows,
    generate_text,
    with_conflicting_columns,
)
from tillmark.llm import encoder, queries, token_counts
from tillmark.llm.token_counts import count_tokens, frequent_pretoken_lengths
from tillmark.llm.words import TextBuffer

_EDGE_CASE_FRAGMENTS = [*" \n\t\r\x00\x0b\x1c\x85\xa0    　", "  ", "\n\n"]
_EDGE_CASE_FRAGMENTS += [
    *"'sA7,<|é日”😀",
    "'s",
    "'ll",
    "the",
    "42",
    "...",
    "<|endoftext|>",
]


@settings(max_examples=1000, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(_EDGE_CASE_FRAGMENTS), max_size=12).map("".join)
        | st.text(max_size=20),
        max_size=4,
    )
)
def test_pretokenization_preserves_token_ids(tokenizer_file, encode, texts):
    ids, offsets = encoder.worker_encoder(tokenizer_file.read_text()).encode(
        pa.array(texts, pa.string())
    )
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == list(map(encode, texts))


def test_cache_overflow_preserves_token_ids(monkeypatch, tokenizer_file, encode):
    monkeypatch.setattr(encoder, "_CACHE_SLOTS", 16)
    monkeypatch.setattr(encoder, "_CACHE_IDS", 500)
    small_cache_encoder = encoder.CachingEncoder(tokenizer_file.read_text())
    for text in (
        generate_text(seed % 3, word_count)
        for seed, word_count in enumerate([20, 20, 9000, 30, 30, 300])
    ):
        assert small_cache_encoder.encode(pa.array([text]))[0].tolist() == encode(text)


def test_sample_corpus_counts_match_tokenizer_without_shuffle(
    spark, corpus_dir, sample_rows, encode
):
    expected_counts = [
        (doc_id, len(text.encode()), len(encode(text))) for doc_id, text in sample_rows
    ]
    result = queries.document_token_counts(spark, corpus_dir)
    assert sorted_rows(result) == sorted_rows(
        (*row, row[2] > 1024) for row in expected_counts
    )
    assert "Exchange" not in result._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("entries", [1, 5000])
def test_edge_case_counts_are_exact_regardless_of_lookup_table_size(
    spark, encode, entries
):
    result = count_tokens(
        with_conflicting_columns(create_df(spark, EDGE_CASE_ROWS), "n_tokens"),
        table_entries=entries,
    )
    expected = [
        (doc_id, len((text or "").encode()), len(encode(text)))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert sorted_rows(result) == sorted_rows(expected)


def test_broadcast_table_contains_frequent_pretokens(spark, tokenizer_file, encode):
    docs = create_df(
        spark,
        [(n, f"{generate_text(n, 3)} hello antidisestablishment") for n in range(50)],
    )
    table = frequent_pretoken_lengths(
        docs, encoder.broadcast_tokenizer(spark), entries=8
    )
    query_buffer = TextBuffer.of(pa.array([" hello antidisestablishment absent"]))
    pretokens = encoder.worker_encoder(tokenizer_file.read_text()).pre_tokens(
        query_buffer
    )
    assert np.array_equal(
        table.get(pretokens.hashes), [1, len(encode(" antidisestablishment")), -1]
    )


def test_broadcast_table_is_built_from_all_documents(
    spark, monkeypatch, tokenizer_file, encode
):
    words = [" north", " south", " east", " west"]
    texts = ["hello"] * 20_000 + [word * 5_000 for word in words]
    table = encoder.HashTable(1 << 17)
    monkeypatch.setattr(token_counts, "HashTable", lambda slots: table)
    count_tokens(create_df(spark, list(enumerate(texts))))
    pretokens = encoder.worker_encoder(tokenizer_file.read_text()).pre_tokens(
        TextBuffer.of(pa.array(words))
    )
    assert table.get(pretokens.hashes).tolist() == [len(encode(word)) for word in words]


def test_counts_match_alternative_tokenizer(spark, tokenizer_file):
    path = str(tokenizer_file.with_name("word_bpe_49k.json"))
    rows = [
        (1, "Hello,  World's END\n"),
        (2, "   "),
        (3, None),
        (4, generate_text(4, 200)),
    ]
    tokenizer = Tokenizer.from_file(path)
    expected = [
        (doc_id, len(tokenizer.encode(text or "", add_special_tokens=False)))
        for doc_id, text in rows
    ]
    assert (
        sorted_rows(count_tokens(create_df(spark, rows), path).drop("n_bytes"))
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert count_tokens(create_df(spark, [])).count() == 0
