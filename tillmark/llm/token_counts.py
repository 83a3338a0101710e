"""Exact token counts using a two-tier map-side lookup.

The first tier is a broadcast table of token counts for frequent pre-tokens. Misses fall back to the Python worker's
cache, and only pre-tokens missing from both are encoded. Only bounded per-partition summaries are shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.llm.encoder import HashTable, broadcast_tokenizer, worker_encoder
from tillmark.llm.runtime import select_id_and_text, map_batches, map_texts, text_chunks
from tillmark.llm.words import TextBuffer, sum_segments


def _misra_gries_summary(
    partial_counts: list[pd.DataFrame], entries: int
) -> pd.DataFrame:
    """Sum `uses` by `key`, then decrement all counts so at most `entries` keys remain (Misra and Gries, 1982)."""
    merged = (
        pd.concat(partial_counts)
        .groupby("key", as_index=False, sort=False)
        .agg({"length": "first", "uses": "sum"})
    )
    if len(merged) > entries:
        merged["uses"] -= np.partition(merged["uses"].to_numpy(), -entries - 1)[
            -entries - 1
        ]
    return merged[merged["uses"] > 0]


def frequent_pretoken_lengths(
    docs: DataFrame, tokenizer: Broadcast, entries: int
) -> HashTable:
    """Build a lookup table of token counts for up to `entries` pre-tokens that are frequent across the corpus.

    Each partition keeps a summary of that size, and Spark merges the summaries. A pre-token's frequency is undercounted
    by at most 1 / `entries` of all pre-token occurrences, regardless of input order.
    """

    def summarize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        encoder, partial_counts = worker_encoder(tokenizer.value), []
        for chunk, _ in text_chunks(batches):
            texts = TextBuffer.of(chunk)
            pretokens = encoder.pre_tokens(texts)
            codes, keys = pd.factorize(pretokens.hashes.view(np.int64))
            first_indices = np.flatnonzero(
                np.diff(np.maximum.accumulate(codes), prepend=-1)
            )
            lengths = encoder.lengths(texts, pretokens, first_indices)
            partial_counts.append(
                pd.DataFrame(
                    {"key": keys, "length": lengths, "uses": np.bincount(codes)}
                )
            )
            if sum(map(len, partial_counts)) > 4 * entries:
                partial_counts = [_misra_gries_summary(partial_counts, entries)]
        if partial_counts:
            yield [
                column.to_numpy()
                for _, column in _misra_gries_summary(partial_counts, entries).items()
            ]

    summaries = map_batches(
        docs.select("text"), summarize_partition, "key long, length long, uses long"
    )
    merged = summaries.groupBy("key", "length").agg(F.sum("uses").alias("uses"))
    top_pretokens = merged.orderBy(F.desc("uses"), "key").limit(entries).toArrow()
    table = HashTable(2 * entries)
    table.put(top_pretokens["key"].to_numpy(), top_pretokens["length"].to_numpy())
    return table


def count_tokens(
    docs: DataFrame, tokenizer_path: str | None = None, table_entries: int = 1 << 16
) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` for every row, matching the tokenizer without added special tokens.

    The broadcast table takes 32 * `table_entries` bytes. Its size affects only performance: every pre-token is counted
    by one of the two tiers.

    Null text is treated as empty and has no tokens. Rows are counted independently, so null or duplicate IDs pass
    through.
    """
    docs = select_id_and_text(docs)
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    table = frequent_pretoken_lengths(docs, tokenizer, table_entries)
    broadcast_table = docs.sparkSession.sparkContext.broadcast(table)

    def count_chunk_tokens(chunk: pa.Array) -> list[np.ndarray]:
        encoder = worker_encoder(tokenizer.value)
        texts = TextBuffer.of(chunk)
        pretokens = encoder.pre_tokens(texts)
        lengths = broadcast_table.value.get(pretokens.hashes)
        miss_indices = np.flatnonzero(lengths < 0)
        lengths[miss_indices] = encoder.lengths(texts, pretokens, miss_indices)
        return [np.diff(texts.offsets), sum_segments(lengths, pretokens.offsets)]

    return map_texts(docs, count_chunk_tokens, "n_bytes long, n_tokens long")
