"""PII detection: regex rules for standard formats, and a trained sequence tagger for non-standard ones.

The tagger is trained on labelled spans, augmented with synthetic values in other formats. It processes each text in
full, using overlapping windows. Values spelled out entirely in English words are detected with regexes.
"""

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.llm.pii_rules import (
    ANCHOR_PATTERN,
    KINDS,
    SPELLED_HINT_PATTERN,
    is_valid,
    find_rule_spans,
    find_spelled_spans,
)
from tillmark.llm.runtime import select_id_and_text, map_batches, map_texts, text_chunks
from tillmark.llm.tagger import PADDING, WINDOW, Tagger, encode_symbols

_SPANS_SCHEMA = (
    "spans array<struct<kind: string, start: long, end: long, is_base: boolean>>"
)

# Characters of training context on each side of an anchor. This is the maximum length of an email's local part.
_CONTEXT_CHARS = 64

# Synthetic value templates: # is a digit, % a number up to 255, and ~ a word. The None key holds negative examples.
_VALUE_TEMPLATES = {
    "email": "~@~.com|~.~##@~.~.org|~_~@~-~.net|~ @ ~.com|~ [at] ~ [dot] com|~.~(at)~.org|~[at]~[dot]net",
    "ip": "%.%.%.%|%[.]%[.]%[.]%|%.%.%[.]%|% . % . % . %|%(dot)%(dot)%(dot)%",
    "card": "################|#### #### #### ####|####-######-#####|####.####.####.####|#### - #### - #### - ####",
    "phone": "+# (###) ###-####|+## ## #### ####|(###) ###-####|###-###-####|###.###.####|## ## ## ## ##",
    None: "#|%|####|#.#|#.##.#|####-##-##|##/##/####|##:##|$#,###.##|#,###,###,###|@~|~#~##",
}
_VALUE_DELIMITERS = (("", ""), ("", ""), ("", "."), ("", ","), ("<", ">"), ("\n", "\n"))

_Example = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class TrainingConfig:
    """Tagger hyperparameters: model size, training sample limit and gradient descent settings."""

    hidden: int = 24
    max_passages: int = 4_000
    steps: int = 300
    batch: int = 24
    learning_rate: float = 0.04
    seed: int = 0


def _find_passages(text: str) -> list[list[int]]:
    """Return the merged [start, end] ranges of text within `_CONTEXT_CHARS` of an anchor."""
    passages = []
    for anchor in re.finditer(f"(?:{ANCHOR_PATTERN})++", text):
        if not passages or anchor.start() - _CONTEXT_CHARS > passages[-1][1]:
            passages.append([max(anchor.start() - _CONTEXT_CHARS, 0), 0])
        passages[-1][1] = min(anchor.end() + _CONTEXT_CHARS, len(text))
    return passages


def _tag_span(tags: np.ndarray, kind: str, start: int, end: int) -> None:
    tags[start:end] = 2 * KINDS.index(kind) + 2
    tags[start:end][:1] -= 1


def _decode_spans(tags: np.ndarray, offset: int) -> Iterator[tuple[int, int, int]]:
    bounds = np.flatnonzero(np.append((tags == 0) | (tags % 2 == 1), True))
    for start, end in zip(
        bounds[:-1][tags[bounds[:-1]] > 0],
        bounds[1:][tags[bounds[:-1]] > 0],
        strict=True,
    ):
        yield offset + int(start), int(tags[start]) // 2, offset + int(end)


def _labelled_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Yield the symbols and tags around each anchor, in segments of up to two windows.

    A text without anchors contributes its first window as an example of plain text.
    """
    for chunk, other_columns in text_chunks(batches):
        records = []
        for text, spans in zip(
            chunk.to_pylist(), other_columns["spans"].to_pylist(), strict=True
        ):
            tags = np.zeros(len(text), np.uint8)
            for span in sorted(
                spans or [], key=lambda span: span["start"] - span["end"]
            ):
                if not tags[span["start"] : span["end"]].any():
                    _tag_span(tags, span["kind"], span["start"], span["end"])
            passages = _find_passages(text)
            for start, end in passages or [(0, min(len(text), WINDOW))]:
                for segment in (
                    slice(pos, pos + 2 * WINDOW)
                    for pos in range(start, end, 2 * WINDOW)
                ):
                    records.append(
                        (
                            bool(passages),
                            encode_symbols(text[segment]).tobytes(),
                            tags[segment].tobytes(),
                        )
                    )
        if records:
            yield list(zip(*records, strict=True))


def _inject_synthetic_value(example: _Example, rng: random.Random) -> _Example:
    """Return a copy of the example with one synthetic value inserted at a word boundary."""
    generators = {
        "#": lambda: "0",
        "%": lambda: "0" * rng.randint(1, 3),
        "~": lambda: "".join(
            rng.choices(
                "etaoinshrdlcumwfgypbvkjxqz", range(26, 0, -1), k=rng.randint(2, 9)
            )
        ),
    }
    kind, (prefix, suffix) = rng.choice(list(_VALUE_TEMPLATES)), rng.choice(
        _VALUE_DELIMITERS
    )
    value = re.sub(
        "[#%~]",
        lambda match: generators[match[0]](),
        rng.choice(_VALUE_TEMPLATES[kind].split("|")),
    )
    new_symbols = encode_symbols(f"{prefix}{value}{suffix} ")
    new_tags = np.zeros_like(new_symbols)
    if kind:
        _tag_span(new_tags, kind, len(prefix), len(prefix) + len(value))
    symbols, tags = example
    word_boundaries = np.flatnonzero((symbols == PADDING) & (tags == 0)) + 1
    insert_pos = rng.choice(
        [0, *word_boundaries[word_boundaries + len(value) < WINDOW]]
    )
    return np.insert(symbols, insert_pos, new_symbols), np.insert(
        tags, insert_pos, new_tags
    )


def _generate_batches(
    examples: list[_Example], training: TrainingConfig
) -> Iterator[_Example]:
    """Yield batches of randomly sampled windows indefinitely, adding one or two synthetic values to each window."""
    rng = random.Random(training.seed)
    while True:
        symbols = np.full((WINDOW, training.batch), PADDING, np.uint8)
        tags = np.zeros_like(symbols)
        for column, (passage_symbols, passage_tags) in enumerate(
            rng.choices(examples, k=training.batch)
        ):
            start = rng.choice(np.flatnonzero(np.append(passage_tags, 0) == 0)[:WINDOW])
            example = passage_symbols[start:], passage_tags[start:]
            for _ in range(rng.randint(1, 2)):
                example = _inject_synthetic_value(example, rng)
            for batch_array, values in zip((symbols, tags), example, strict=True):
                batch_array[: len(values), column] = values[:WINDOW]
        yield symbols, tags


def train_tagger(
    labelled_df: DataFrame, training: TrainingConfig = TrainingConfig()
) -> Tagger:
    """Train a tagger on up to `training.max_passages` passages of texts whose `spans` have `kind`, `start` and `end`.

    Passages with anchors are sampled first. Where spans overlap, the longest is used. Null texts and spans are treated
    as empty. If there is no text, the tagger is trained on synthetic values only.
    """
    input_df = labelled_df.select(F.col("text").cast("string"), "spans")
    passages = map_batches(
        input_df, _labelled_passages, "anchored boolean, symbols binary, tags binary"
    ).distinct()
    sample = (
        passages.orderBy(F.desc("anchored"), F.xxhash64("symbols", "tags"))
        .limit(training.max_passages)
        .collect()
    )
    pairs = [(row.symbols, row.tags) for row in sample] or [(b"", b"")]
    examples = [
        (np.frombuffer(symbols, np.uint8), np.frombuffer(tags, np.uint8))
        for symbols, tags in pairs
    ]
    tagger = Tagger.untrained(
        len(KINDS), training.hidden, np.random.default_rng(training.seed)
    )
    tagger.fit(
        _generate_batches(examples, training),
        np.linspace(training.learning_rate, 0, training.steps, endpoint=False),
    )
    return tagger


def _detect_spans(chunk: pa.Array, tagger: Tagger | None) -> list[list[tuple]]:
    texts = chunk.to_pylist()
    row_spans = [[] for _ in range(len(chunk))]
    for row_index in np.flatnonzero(pc.match_substring_regex(chunk, ANCHOR_PATTERN)):
        row_spans[row_index] = [
            (*span, True) for span in find_rule_spans(texts[row_index])
        ]

    if tagger:
        spelled_hints = pc.match_substring_regex(
            chunk, SPELLED_HINT_PATTERN
        ).to_pylist()
        for text, spans, tags, has_hint in zip(
            texts, row_spans, tagger.tag(texts), spelled_hints, strict=True
        ):
            if not (has_hint or tags.any()):
                continue
            is_covered = np.zeros(len(text), bool)
            for start, _, end, _ in spans:
                is_covered[start:end] = True
            for start, kind, end in (
                *(find_spelled_spans(text) if has_hint else ()),
                *_decode_spans(tags, 0),
            ):
                if not is_covered[start:end].any() and is_valid(
                    KINDS[kind], text[start:end]
                ):
                    spans.append((start, kind, end, False))
                    is_covered[start:end] = True
    return [
        [
            (KINDS[kind], start, end, is_base)
            for start, kind, end, is_base in sorted(spans)
        ]
        for spans in row_spans
    ]


def label_by_rules(docs: DataFrame, max_documents: int = 10_000) -> DataFrame:
    """Generate weak labels for `train_tagger`: rule-based `spans` for a sample of about `max_documents` texts."""
    fraction = max_documents / max(docs.count(), 1)
    sample = select_id_and_text(docs).where(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(2**53)) < fraction * 2**53
    )

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        return (
            [chunk, _detect_spans(chunk, None)] for chunk, _ in text_chunks(batches)
        )

    return map_batches(sample, label_partition, f"text string, {_SPANS_SCHEMA}")


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Return `doc_id` and PII `spans` for each row, with spans sorted by start, then `KINDS` order. Does not shuffle.

    Each span has `kind`, `start` and `end` (in code points), and `is_base`, which is true for rule matches. Rule
    matches are always kept. Spelled-out values, then tagger predictions, are added if they are valid for their kind
    and do not overlap a span that was already accepted.

    Null or empty texts have no spans. Rows are processed independently, so null and duplicate ids are preserved.
    """
    return map_texts(
        select_id_and_text(docs),
        lambda chunk: [_detect_spans(chunk, tagger)],
        _SPANS_SCHEMA,
    )
