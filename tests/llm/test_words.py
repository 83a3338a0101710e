"""Tests that vectorized word splitting matches a regex reference and that word hashes depend only on content."""

import re

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tillmark.llm import runtime
from tillmark.llm.words import TextBuffer


@given(st.lists(st.text("abA \n\x00é😀", max_size=40), max_size=6))
def test_words_are_split_on_whitespace(texts):
    buffer = TextBuffer.of(pa.array(["ahead", *texts], pa.string())[1:])
    words = buffer.words()
    actual = [
        buffer.data[start:end].decode() for start, end in zip(words.starts, words.ends)
    ]
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts]
    assert actual == sum(expected, []) and words.counts.tolist() == list(
        map(len, expected)
    )
    assert (
        len(set(zip(actual, words.hashes)))
        == len(set(actual))
        == len(set(words.hashes))
    )


def test_long_word_hashes_depend_on_every_byte_and_block_order():
    variants = [f"{'a' * position}b{'a' * (40 - position)}" for position in range(41)]
    variants += ["a" * 8 + "b" * 8 + "c" * 8, "a" * 8 + "c" * 8 + "b" * 8]
    assert len(set(TextBuffer.of(pa.array(variants)).words().hashes)) == len(variants)


def test_chunks_are_size_bounded_and_contain_each_row_once():
    texts = ["w" * 10_000] * 200 + [None] * 20_000 + ["w" * 2 * runtime.CHUNK_BYTES]
    chunks = list(
        runtime.text_chunks([pa.record_batch({"n": range(len(texts)), "text": texts})])
    )
    assert [
        n for _, other_columns in chunks for n in other_columns["n"].to_pylist()
    ] == list(range(len(texts)))
    for chunk, _ in chunks:
        assert chunk.null_count == 0 and (
            len(chunk) == 1 or chunk.nbytes < 2 * runtime.CHUNK_BYTES
        )
