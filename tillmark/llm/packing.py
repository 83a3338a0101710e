"""Pack documents into training sequences using best-two-fit bin packing (Friesen and Langston, 1991).

Pieces of equal length are interchangeable, so the packing plan is computed from the corpus's length histogram, whose
size depends only on the sequence length. Each piece is then assigned a slot by its rank among pieces of the same
length. The result matches a single sequential run over all pieces, with no space wasted at partition boundaries.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillmark.llm.encoder import broadcast_tokenizer, worker_encoder
from tillmark.llm.runtime import select_id_and_text, map_batches, text_chunks
from tillmark.llm.words import counts_to_offsets, concat_ranges
from tillmark.session import collect_at_most, create_local_df, store

SEQUENCE_TOKENS = 2048


def split_into_pieces(
    docs: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    tokenizer_path: str | None = None,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenise each document, append `eos_id`, and split it into pieces of at most `capacity` tokens.

    The first piece holds the remainder. Returns `doc_id`, `piece` (zero-based), `start` (token offset in the
    document), `length` and `ids` (little-endian uint32 values). Null or empty text produces only `eos_id`. Rows with
    null or duplicate ids are treated as ordinary documents.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def tokenize_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for texts, rows in text_chunks(batches):
            ids, offsets = worker_encoder(tokenizer.value).encode(texts)
            ids = np.insert(ids, offsets[1:], eos_id)
            doc_lengths = np.diff(offsets) + 1
            piece_counts = -(-doc_lengths // capacity)
            doc_idx = np.repeat(np.arange(len(texts)), piece_counts)
            piece_idx = concat_ranges(0, piece_counts)
            end = (
                doc_lengths[doc_idx]
                - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
            )
            length = np.minimum(end, capacity)
            buffers = [
                None,
                pa.py_buffer(counts_to_offsets(length) * ids.itemsize),
                pa.py_buffer(ids),
            ]
            token_bytes = pa.Array.from_buffers(
                pa.large_binary(), len(piece_idx), buffers
            )
            yield [
                rows["doc_id"].take(doc_idx),
                piece_idx,
                end - length,
                length,
                token_bytes,
            ]

    return map_batches(
        select_id_and_text(docs),
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def _fill_greedily(
    length_counts: np.ndarray, packed_lengths: list[int], capacity: int
) -> None:
    """Fill a sequence with the longest pieces that fit, updating `length_counts` and `packed_lengths` in place."""
    while len(
        candidate_lengths := np.flatnonzero(
            length_counts[: capacity - sum(packed_lengths) + 1]
        )
    ):
        length = int(candidate_lengths[-1])
        copies = min(
            int(length_counts[length]), (capacity - sum(packed_lengths)) // length
        )
        packed_lengths += [length] * copies
        length_counts[length] -= copies


def _best_fit_pair(length_counts: np.ndarray, gap: int) -> list[int]:
    """Return the two available lengths that best fill `gap`, or [] if no pair fits. Ties go to the most even pair."""
    lengths = np.flatnonzero(length_counts[:gap])
    shorter = lengths[2 * lengths <= gap][::-1]
    longer = lengths[np.searchsorted(lengths, gap - shorter, side="right") - 1]
    totals = np.where(
        (longer > shorter) | (length_counts[shorter] > 1), shorter + longer, 0
    )
    return (
        [int(longer[totals.argmax()]), int(shorter[totals.argmax()])]
        if totals.any()
        else []
    )


def best_two_fit(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Pack a histogram of piece lengths, yielding each packing pattern and the number of sequences that use it.

    Each sequence is filled greedily. If it has several pieces, the shortest is repeatedly replaced by two unpacked
    pieces while that leaves less unused space. The pattern is then reused as often as the remaining counts allow.
    """
    length_counts = np.zeros(capacity + 1, np.int64)
    length_counts[list(histogram)] = list(histogram.values())
    while length_counts.any():
        remaining = length_counts.copy()
        packed_lengths = []
        _fill_greedily(remaining, packed_lengths, capacity)
        while len(packed_lengths) > 1 and sum(packed_lengths) < capacity:
            shortest = min(packed_lengths)
            pair = _best_fit_pair(remaining, capacity - sum(packed_lengths) + shortest)
            if sum(pair) <= shortest:
                break
            packed_lengths.remove(shortest)
            packed_lengths += pair
            np.add.at(remaining, [shortest, *pair], [1, -1, -1])
        pattern = Counter(packed_lengths)
        repeats = min(
            int(length_counts[length]) // copies for length, copies in pattern.items()
        )
        length_counts -= repeats * (length_counts - remaining)
        yield pattern, repeats


def _slot_runs(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield the packing plan as rank ranges per length. Each range fills consecutive sequences, `copies` at a time."""
    next_rank, sequence_id = Counter(), 0
    for pattern, repeats in best_two_fit(histogram, capacity):
        offset = 0
        for length, copies in pattern.items():
            yield length, next_rank[length], next_rank[
                length
            ] + copies * repeats, copies, sequence_id, offset
            next_rank[length] += copies * repeats
            offset += copies * length
        sequence_id += repeats


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Bin-pack pieces into sequences of `capacity` tokens, assigning each a `sequence_id` and `offset`.

    `pieces` must have `doc_id`, `piece` and a `length` from 1 to `capacity`. Other columns are preserved, but existing
    `sequence_id` and `offset` columns are replaced. Pieces of equal length are assigned slots in id hash order.
    Ranking is salted with one bucket per shuffle partition, so common lengths do not become hot keys.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    piece_hash = F.xxhash64(
        F.coalesce("doc_id", F.monotonically_increasing_id()), "piece"
    )
    salt = F.pmod(
        piece_hash, F.lit(int(spark.conf.get("spark.sql.shuffle.partitions")))
    )
    salted = store(
        pieces.select("length", salt.alias("salt"), F.struct("*").alias("row")),
        "pieces",
    )

    histogram = dict(
        collect_at_most(salted.groupBy("length").count(), capacity, "lengths of pieces")
    )
    if not all(length in range(1, capacity + 1) for length in histogram):
        raise ValueError(f"every piece must hold 1 to {capacity} tokens")
    run_schema = "run_length long, first_rank long, end_rank long, copies long, first_sequence long, first_offset long"
    runs = create_local_df(spark, _slot_runs(histogram, capacity), run_schema)

    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - F.col("count")
    bucket_offsets = (
        salted.groupBy("length", "salt")
        .count()
        .select("length", "salt", rank_offset.alias("earlier"))
    )
    rank_in_bucket = (
        F.row_number().over(
            Window.partitionBy("length", "salt").orderBy("row.doc_id", "row.piece")
        )
        - 1
    )
    ranked = salted.withColumn("place", rank_in_bucket).join(
        bucket_offsets, ["length", "salt"]
    )

    rank = F.col("earlier") + F.col("place")
    join_condition = [
        F.col("length") == F.col("run_length"),
        rank >= F.col("first_rank"),
        rank < F.col("end_rank"),
    ]
    with_slots = ranked.join(F.broadcast(runs), join_condition).withColumn(
        "slot", rank - F.col("first_rank")
    )
    return with_slots.select(
        "row.*",
        F.expr("first_sequence + slot div copies").alias("sequence_id"),
        F.expr("first_offset + slot % copies * length").alias("offset"),
    )


def packing_manifest(
    docs: DataFrame, capacity: int = SEQUENCE_TOKENS, tokenizer_path: str | None = None
) -> DataFrame:
    """Return the sequence assignment of every document piece, with an `ids_crc32` checksum instead of token ids."""
    pieces = split_into_pieces(docs, capacity, tokenizer_path)
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the `ids` of packed pieces into one row per sequence, with their `doc_ids` and `offsets`."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
