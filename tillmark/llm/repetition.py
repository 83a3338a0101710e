"""Quality filters based on repetition coverage: the fraction of a text made up of duplicate n-grams and lines."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.llm.runtime import select_id_and_text, map_texts
from tillmark.llm.words import (
    TextSpans,
    TextBuffer,
    build_byte_class_table,
    counts_to_offsets,
    extend_rolling_hashes,
    sum_segments,
)

_SYMBOL_BYTES = build_byte_class_table(rb"[#*$%&|<>]")
_NON_NEWLINE_BYTES = build_byte_class_table(rb"[^\n]")
_UTF8_CONTINUATION_BYTES = build_byte_class_table(rb"[\x80-\xBF]")


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds a text must meet. Coverage limits are the maximum fraction of word characters in duplicates."""

    min_words: int = 20
    window: int = 8
    max_repeat_percent: int = 30
    line_coverage: float = 0.30
    ngram_coverage: Mapping[int, float] = field(
        default_factory=lambda: {2: 0.50, 3: 0.35, 4: 0.30, 6: 0.25, 10: 0.20}
    )


def _flag_duplicates(
    hashes: np.ndarray, text_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: whether each hash occurs more than once in its text, and whether it occurred there earlier."""
    codes, _ = pd.factorize(extend_rolling_hashes(hashes, text_ids.astype(np.uint64)))
    # Codes are assigned in order of first appearance, so a first occurrence increases the running maximum.
    return (
        np.bincount(codes)[codes] > 1,
        np.diff(np.maximum.accumulate(codes), prepend=-1) == 0,
    )


def _repeated_ngrams(
    words: TextSpans, max_length: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (length, all starts, starts excluding first occurrences) for the n-grams repeated within a text.

    An n-gram can only repeat if its prefix does, so each iteration extends only the repeated hashes by one word.
    """
    text_ids = words.owners
    remaining = words.remaining
    starts = np.arange(len(text_ids))
    hashes = np.zeros(len(text_ids), np.uint64)
    for length in range(1, max_length + 1):
        in_bounds = remaining[starts] >= length
        starts = starts[in_bounds]
        hashes = extend_rolling_hashes(
            hashes[in_bounds], words.hashes[starts + length - 1]
        )
        is_repeated, seen_before = _flag_duplicates(hashes, text_ids[starts])
        dup_starts = starts[seen_before]
        starts = starts[is_repeated]
        hashes = hashes[is_repeated]
        yield length, starts, dup_starts


def _covered_weight(
    words: TextSpans, starts: np.ndarray, length: int, prefix_sums: np.ndarray
) -> np.ndarray:
    """Sum the weights of each text's words covered by the n-grams at `starts`, which must be sorted ascending."""
    ends = starts + length
    ends[:-1] = np.minimum(ends[:-1], starts[1:])
    return sum_segments(
        prefix_sums[ends] - prefix_sums[starts], np.searchsorted(starts, words.offsets)
    )


def _compute_metrics(chunk: pa.Array, rules: RepetitionRules) -> list[np.ndarray]:
    texts = TextBuffer.of(chunk)
    words = texts.words()
    lines = texts.words(_NON_NEWLINE_BYTES)
    continuation_word_ids = np.searchsorted(
        words.ends, np.flatnonzero(texts.mask(_UTF8_CONTINUATION_BYTES)), side="right"
    )
    char_offsets = counts_to_offsets(
        words.ends
        - words.starts
        - np.bincount(continuation_word_ids, minlength=len(words.starts))
    )
    word_chars = np.diff(char_offsets[words.offsets])
    symbol_counts = np.diff(
        np.searchsorted(np.flatnonzero(texts.mask(_SYMBOL_BYTES)), texts.offsets)
    )

    first_word, end_word = np.searchsorted(words.starts, [lines.starts, lines.ends])
    is_dup_line = _flag_duplicates(lines.hashes, lines.owners)[1] & (
        end_word > first_word
    )
    line_chars = sum_segments(
        is_dup_line * (char_offsets[end_word] - char_offsets[first_word]), lines.offsets
    )

    ngram_chars = {}
    for length, all_starts, dup_starts in _repeated_ngrams(
        words, max([rules.window, *rules.ngram_coverage])
    ):
        if length == rules.window:
            repeat_words = _covered_weight(
                words, all_starts, length, np.arange(len(char_offsets))
            )
        if length in rules.ngram_coverage:
            ngram_chars[length] = _covered_weight(
                words, dup_starts, length, char_offsets
            )

    ratios = [
        chars / np.maximum(word_chars, 1)
        for chars in (line_chars, *map(ngram_chars.get, rules.ngram_coverage))
    ]
    return [
        words.counts,
        word_chars,
        symbol_counts,
        sum_segments(is_dup_line, lines.offsets),
        repeat_words,
        *ratios,
    ]


def apply_repetition_rules(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Compute repetition metrics and filter flags in one pass, without a shuffle. Words are split on ASCII whitespace.

    Returns `doc_id` and:
    - `n_words`, `word_chars` (code points in words) and `n_symbols` (characters in `#*$%&|<>`);
    - `n_dup_lines`: non-blank lines that duplicate an earlier line;
    - `n_repeat_words`: words in repeated windows of `rules.window` words, including the first occurrence;
    - `dup_line_coverage` and `dup_<n>gram_coverage`: the fraction of `word_chars` in second and later occurrences;
    - `base_failed`: the text has too few words, or too many words in repeated windows;
    - `kept`: `base_failed` is false and no coverage exceeds its limit. A value equal to its limit passes.

    Null or empty texts get 0 for every metric and fail. Rows are evaluated independently, regardless of id.
    """
    limits = {"dup_line_coverage": rules.line_coverage}
    limits |= {
        f"dup_{length}gram_coverage": limit
        for length, limit in rules.ngram_coverage.items()
    }
    counts_schema = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    schema = ", ".join([counts_schema, *(f"{name} double" for name in limits)])
    metrics_df = map_texts(
        select_id_and_text(docs), lambda chunk: _compute_metrics(chunk, rules), schema
    )

    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < rules.min_words) | is_repetitive
    any_failed = F.greatest(
        base_failed, *(F.col(name) > limit for name, limit in limits.items())
    )
    return metrics_df.withColumns({"base_failed": base_failed, "kept": ~any_failed})
