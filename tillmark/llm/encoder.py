"""Cached tokenization on executors. Texts are split into pre-tokens, and only cache misses go to the tokenizer."""

import json
import os
import re
import string
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillmark.llm.words import (
    NOT_SPACE,
    TextSpans,
    TextBuffer,
    build_byte_class_table,
    counts_to_offsets,
    concat_ranges,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Each worker's cache uses 32 MB for hash table slots and 32 MB for token ids, and is reset when the id buffer is full.
_CACHE_SLOTS = 1 << 21
_CACHE_IDS = 1 << 23

_ENCODED_AT_ONCE = 4096
_ALPHANUMERIC = build_byte_class_table(rb"[A-Za-z0-9]")
_ASCII = build_byte_class_table(rb"[\x00-\x7F]")
_CONTROL = build_byte_class_table(rb"[\x00-\x20]")

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_IN_WIDE_SPACE = build_byte_class_table(rb"[\x80\x81\x9A\xA0\xC2]")


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a `tokenizers` JSON file to the executors. Defaults to `DEFAULT_TOKENIZER` in $TOKENIZER_DIR."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return spark.sparkContext.broadcast(file.read_text(encoding="utf-8"))


class HashTable:
    """A fixed-size, direct-mapped table from 64-bit hashes to integers. A new entry evicts the one in its slot."""

    def __init__(self, slots: int):
        self._entries = np.full((1 << (slots - 1).bit_length(), 2), -1, np.int64)

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """Return the value stored for each hash, or -1 if it is missing."""
        keys = hashes.view(np.int64)
        entries = self._entries.take(keys & (len(self._entries) - 1), axis=0)
        return np.where(entries[:, 0] == keys, entries[:, 1], -1)

    def put(self, hashes: np.ndarray, values: np.ndarray) -> None:
        """Store non-negative values. If several of the hashes map to the same slot, only the first is stored."""
        keys = hashes.view(np.int64)
        slots, first_indices = np.unique(
            keys & (len(self._entries) - 1), return_index=True
        )
        self._entries[slots] = np.column_stack(
            [keys[first_indices], values[first_indices]]
        )


class CachingEncoder:
    """A caching encoder that produces the same ids as the tokenizer, without special tokens, truncation or padding.

    A byte-level BPE tokenizer encodes each pre-token independently, so texts are split at guaranteed pre-token
    boundaries: after the last character before whitespace, and between an alphanumeric character and punctuation. The
    few spans that contain multiple pre-tokens are cached as a single entry. Other tokenizer types receive whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        config = (
            json.loads(self._tokenizer.pre_tokenizer.__getstate__())
            if self._tokenizer.pre_tokenizer
            else {}
        )
        self._may_cut = (
            self._tokenizer.normalizer is None
            and config.items()
            >= {
                "type": "ByteLevel",
                "use_regex": True,
                "add_prefix_space": False,
            }.items()
            and not any(
                t.lstrip or t.rstrip or t.single_word or re.search(r"\s", t.content)
                for t in added_tokens
            )
        )
        punctuation = set(string.punctuation).difference(
            *(token.content for token in added_tokens)
        )
        self._punctuation = bytes(chr(value) in punctuation for value in range(256))
        self._forget()

    def _forget(self) -> None:
        self._places, self._ids, self._used = (
            HashTable(_CACHE_SLOTS),
            np.empty(_CACHE_IDS, "<u4"),
            0,
        )

    def pre_tokens(self, texts: TextBuffer) -> TextSpans:
        """Split texts into spans whose concatenated token ids equal those of the full text."""
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        if self._may_cut:
            is_visible = ~texts.mask(_CONTROL)
            is_visible[1:] &= texts.mask(_ASCII)[1:] | ~texts.mask(_IN_WIDE_SPACE)[:-1]
            is_boundary[1:-1] = is_visible[:-1] & ~texts.mask(NOT_SPACE)[1:]
            is_boundary[1:-1] |= (
                texts.mask(_ALPHANUMERIC)[:-1] & texts.mask(self._punctuation)[1:]
            )
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return texts.slices(boundaries[:-1], boundaries[1:])

    def _learn(self, pre_tokens: list[str]) -> np.ndarray:
        """Encode new pre-tokens into the id buffer and return their locations, packed as `start << 32 | length`."""
        encoding = self._tokenizer.encode(
            pre_tokens, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(pre_tokens)
        )
        start, self._used = self._used, self._used + len(encoding)
        if self._used > len(self._ids):
            self._ids = np.resize(self._ids, self._used + self._used // 8)
        self._ids[start : self._used] = encoding.ids
        return (start + counts_to_offsets(lengths)[:-1]) << 32 | lengths

    def _locate(
        self, texts: TextBuffer, spans: TextSpans, selection: np.ndarray | slice
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the id buffer offset and token count of each selected pre-token, encoding any cache misses."""
        if self._used > _CACHE_IDS:
            self._forget()
        hashes = spans.hashes[selection]
        starts = spans.starts[selection]
        ends = spans.ends[selection]
        locations = self._places.get(hashes)
        misses = np.flatnonzero(locations < 0)
        if len(misses):
            new_hashes, first_indices, inverse = np.unique(
                hashes[misses], return_index=True, return_inverse=True
            )
            bounds = zip(
                starts[misses[first_indices]].tolist(),
                ends[misses[first_indices]].tolist(),
                strict=True,
            )
            pre_tokens = [
                texts.data[start:end].decode(errors="replace") for start, end in bounds
            ]
            batch_starts = range(0, len(pre_tokens), _ENCODED_AT_ONCE)
            new_locations = np.concatenate(
                [
                    self._learn(pre_tokens[i : i + _ENCODED_AT_ONCE])
                    for i in batch_starts
                ]
            )
            self._places.put(new_hashes, new_locations)
            locations[misses] = new_locations[inverse]
        return locations >> 32, locations & 0xFFFFFFFF

    def lengths(
        self, texts: TextBuffer, spans: TextSpans, selection: np.ndarray
    ) -> np.ndarray:
        """Return the number of tokens in each selected pre-token."""
        return self._locate(texts, spans, selection)[1]

    def encode(self, chunk: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of the text boundaries."""
        texts = TextBuffer.of(chunk)
        spans = self.pre_tokens(texts)
        starts, lengths = self._locate(texts, spans, slice(None))
        return (
            self._ids[concat_ranges(starts, lengths)],
            counts_to_offsets(lengths)[spans.offsets],
        )


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> CachingEncoder:
    """Return the per-process encoder, whose cache is shared by all tasks that the worker runs."""
    return CachingEncoder(definition)
