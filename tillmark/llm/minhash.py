"""Near-duplicate detection using an inverted index join on MinHash signature coordinates.

1. Compute each text's word shingle set and signature. Deduplicate identical sets into one equivalence class.
2. Index each class by its (coordinate, value) pairs and compute the length of each posting list.
3. Apply prefix filtering: two signatures that collide in T of K coordinates share one of their K - T + 1 shortest
   lists. The T - 1 longest lists are skipped; their collisions are counted from the signature joined to each posting.
4. Form candidate groups from classes connected by pairs with at least T collisions.
5. Verify links within each candidate group on the full sets. Their connected components are the duplicate groups.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate, pairwise
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.llm.linking import connected_components, spanning_links
from tillmark.llm.runtime import (
    broadcast_if_small,
    select_id_and_text,
    filter_by_keys,
    map_texts,
    row_key,
    materialize_aggregate,
)
from tillmark.llm.words import TextBuffer, to_list_array, mix_hash, counts_to_offsets
from tillmark.session import store

# Shingles per unit of block weight, so blocks of long texts have fewer members.
_SHINGLES_PER_WEIGHT = 2048

_PARITY_BITS = 2048

# Avoids division by zero when only identical sets are linked.
_EPSILON = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking texts whose `shingle_words`-word shingles have a Jaccard similarity of at least `percent`%.

    The false negative probability is at most `miss_chance` at the threshold, and far lower for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    coordinates: int = 128
    miss_chance: float = 1e-6

    @property
    def collisions(self) -> int:
        """The highest collision threshold that keeps the false negative probability within `miss_chance`."""
        num_hashes = self.coordinates
        jaccard = self.percent / 100
        probabilities = (
            comb(num_hashes, hits)
            * jaccard**hits
            * (1 - jaccard) ** (num_hashes - hits)
            for hits in range(num_hashes)
        )
        return max(
            1,
            sum(
                cumulative <= self.miss_chance
                for cumulative in accumulate(probabilities)
            ),
        )

    def shingle_sets(self, chunk: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle hashes in one flat array, with offsets delimiting the sets."""
        words = TextBuffer.of(chunk, lower=True).words()
        hashes = words.ngrams(self.shingle_words)
        is_shingle = words.remaining >= self.shingle_words
        for length in set(words.counts.tolist()) & set(range(1, self.shingle_words)):
            starts = words.offsets[:-1][words.counts == length]
            hashes[starts], is_shingle[starts] = words.ngrams(length)[starts], True
        hashes = hashes[is_shingle]
        offsets = counts_to_offsets(is_shingle)[words.offsets]
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_new = hashes != np.roll(hashes, 1)
        is_new[offsets[offsets < len(hashes)]] = True
        return hashes[is_new], counts_to_offsets(is_new)[offsets]

    def sketch(self, chunk: pa.Array) -> list:
        """Return each text's set size, set digest, signature, and signature truncated to one byte per coordinate."""
        hashes, offsets = self.shingle_sets(chunk)
        sizes = np.diff(offsets)
        permuted = np.empty_like(hashes)
        min_hashes = np.zeros((len(sizes), self.coordinates), np.uint64)
        for coordinate, multiplier in enumerate(
            mix_hash(np.arange(1, self.coordinates + 1, dtype=np.uint64)) | 1
        ):
            np.multiply(hashes, multiplier, out=permuted)
            min_hashes[sizes > 0, coordinate] = np.minimum.reduceat(
                permuted, offsets[:-1][sizes > 0]
            )
        values = mix_hash(min_hashes).astype(np.int32)
        digests = [
            xxhash.xxh3_128_digest(hashes[start:end])
            for start, end in pairwise(offsets)
        ]
        signatures = to_list_array(
            values.ravel(), np.arange(len(offsets)) * self.coordinates
        )
        return [
            sizes,
            digests,
            signatures,
            [row.tobytes() for row in values.astype(np.uint8)],
        ]

    def compare_signatures(self, payloads: pa.Array) -> Callable:
        """Build a Hamming distance function for signatures, scaled so that the collision threshold is 1.

        Truncating coordinates to one byte can only add collisions.
        """
        signatures = np.frombuffer(TextBuffer.of(payloads).data, np.uint8).reshape(
            -1, self.coordinates
        )
        max_mismatches = max(self.coordinates - self.collisions, _EPSILON)
        return (
            lambda left, right, _: (signatures[left] != signatures[right]).sum(axis=1)
            / max_mismatches
        )

    def compare_sets(self, payloads: pa.Array) -> Callable:
        """Build a Jaccard distance function for full shingle sets, scaled so that the link threshold is 1."""
        hashes = payloads.flatten().to_numpy().view(np.uint64)
        sizes = np.diff(payloads.offsets).astype(np.int64)
        sets = np.split(hashes, counts_to_offsets(sizes)[1:-1])
        # Each shingle flips one bit, so the bitmaps' Hamming distance is a lower bound on the symmetric difference.
        parity = np.zeros((len(sets), _PARITY_BITS // 64), np.uint64)
        for bitmap, shingles in zip(parity, sets, strict=True):
            flips = np.bincount(
                shingles.view(np.int64) % _PARITY_BITS, minlength=_PARITY_BITS
            )
            bitmap[:] = np.packbits(flips % 2).view(np.uint64)

        def scaled_jaccard_distance(
            overlap: np.ndarray, total_size: np.ndarray
        ) -> np.ndarray:
            # Divide integers only once, so a pair at the threshold evaluates to exactly 1.
            return (
                100
                * (total_size - 2 * overlap)
                / (max(100 - self.percent, _EPSILON) * (total_size - overlap))
            )

        def distance(left: np.ndarray, right: np.ndarray, limit: float) -> np.ndarray:
            total_size = sizes[left] + sizes[right]
            overlap = (
                total_size
                - np.bitwise_count(parity[left] ^ parity[right]).sum(
                    axis=1, dtype=np.int64
                )
            ) // 2
            for pair in np.flatnonzero(
                scaled_jaccard_distance(overlap, total_size) <= limit
            ):
                overlap[pair] = len(
                    np.intersect1d(
                        sets[left[pair]], sets[right[pair]], assume_unique=True
                    )
                )
            return scaled_jaccard_distance(overlap, total_size)

        return distance


def _prefix_postings(signatures: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each class's prefix postings, keeping only lists shared with other classes.

    Posting lists are sorted by length, so singletons come first and skipped lists last. A class's centrality is its
    total number of collisions with other classes.
    """
    posting_key = (
        F.shiftleft(F.col("coordinate").cast("long"), 32) + F.col("value") + 2**31
    )
    postings = signatures.select(
        "id", F.posexplode("signature").alias("coordinate", "value")
    )
    postings = postings.select("id", posting_key.alias("group"))
    list_lengths = store(
        postings.groupBy("group").count().where("count > 1"), "list-lengths"
    )

    # Pack each list's length and key into one sort key. A class's postings are spread across partitions, so map-side
    # aggregation would only increase the shuffle size.
    key_space = similarity.coordinates * 2**32
    sort_key = F.least("count", F.lit(2**62 // key_space)) * key_space + F.col("group")
    shared_postings = (
        postings.join(list_lengths, "group")
        .select("id", sort_key.alias("place"))
        .repartition("id")
    )
    sorted_postings = shared_postings.groupBy("id").agg(
        F.sort_array(F.collect_list("place")).alias("places"),
        F.expr(f"sum(place div {key_space})").alias("centrality"),
    )
    prefix = F.slice(
        "places",
        1,
        F.greatest(F.size("places") - (similarity.collisions - 1), F.lit(0)),
    )
    prefix_postings = sorted_postings.withColumn("place", F.explode(prefix))
    return prefix_postings.select(
        (F.col("place") % key_space).alias("group"),
        "id",
        F.lit(1).alias("weight"),
        "centrality",
    )


def _find_candidates(classes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return classes that meet the collision threshold with another class, labelled with their candidate `group`."""
    postings = store(_prefix_postings(classes, similarity), "prefix-postings")
    payloads = classes.select("id", F.col("signature_bytes").alias("payload"))
    components = connected_components(
        spanning_links(postings, payloads, similarity.compare_signatures)
    )
    memberships = components.select(
        F.col("root").alias("group"), F.explode(F.array("node", "root")).alias("id")
    )
    grouped_by_id = memberships.unionByName(
        postings.select("id", "centrality"), allowMissingColumns=True
    ).groupBy("id")
    members = grouped_by_id.agg(
        F.max("group").alias("group"), F.max("centrality").alias("centrality")
    ).dropna()
    weight = F.ceil(F.col("n_shingles") / _SHINGLES_PER_WEIGHT).alias("weight")
    return materialize_aggregate(members, "members", postings.count()).join(
        classes.select("id", "row_key", weight), "id"
    )


def _verify_candidates(
    texts: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return connected components under exact Jaccard similarity, recomputing shingle sets for candidates only."""

    def compute_shingle_sets(chunk: pa.Array) -> list:
        hashes, offsets = similarity.shingle_sets(chunk)
        return [to_list_array(hashes.view(np.int64), offsets)]

    candidate_texts = texts.join(
        broadcast_if_small(candidates.select("row_key", "id"), candidates.count()),
        "row_key",
    )
    sets = map_texts(
        candidate_texts.select("id", "text").distinct(),
        compute_shingle_sets,
        "payload array<long>",
    )
    return connected_components(
        spanning_links(candidates, store(sets, "shingle-sets"), similarity.compare_sets)
    )


def _assign_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each row's `row_key`, `n_shingles` and `first`, the key of the row with the smallest id in its group."""
    texts = select_id_and_text(docs).select(row_key().alias("row_key"), "text")
    sketch_schema = (
        "n_shingles long, digest binary, signature array<int>, signature_bytes binary"
    )
    sketches = store(map_texts(texts, similarity.sketch, sketch_schema), "signatures")
    non_empty = sketches.where("n_shingles > 0")
    empty = sketches.where("n_shingles = 0")

    classes = store(
        non_empty.dropDuplicates(["digest"]).withColumn(
            "id", F.monotonically_increasing_id()
        ),
        "classes",
    )
    candidates = store(_find_candidates(classes, similarity), "candidates")
    components = _verify_candidates(texts, candidates, similarity).withColumnRenamed(
        "node", "id"
    )

    roots = classes.join(components, "id", "left").select(
        "digest", F.coalesce("root", "id").alias("root")
    )
    rows = store(
        non_empty.join(roots, "digest").select("row_key", "n_shingles", "root"),
        "components",
    )
    first_key = F.min(F.struct(F.isnull("row_key.doc_id"), "row_key"))["row_key"].alias(
        "first"
    )
    with_first_key = rows.join(
        materialize_aggregate(
            rows.groupBy("root").agg(first_key), "first-rows", rows.count()
        ),
        "root",
    ).drop("root")
    return with_first_key.union(empty.select("row_key", "n_shingles", "row_key"))


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each row to a near-duplicate group.

    Returns `doc_id`, `n_shingles`, `component_id` (the group's smallest id) and `kept` (whether the two ids match).

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle counts as one shingle. Null
    or blank texts have no shingles and are never linked. The similarity threshold is inclusive. Rows are grouped by
    text only, so ids may repeat; `component_id` is null only if every id in the group is null.
    """
    return _assign_duplicate_groups(docs, similarity).select(
        "row_key.doc_id",
        "n_shingles",
        F.col("first.doc_id").alias("component_id"),
        F.col("first.doc_id").eqNullSafe(F.col("row_key.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each group from `near_duplicate_groups`, preserving all columns.

    Rows with the same id and text are deduplicated too. Texts are shuffled only if very many rows are dropped.
    """
    key_counts = (
        _assign_duplicate_groups(docs, similarity)
        .groupBy("row_key", (F.col("row_key") == F.col("first")).alias("stays"))
        .count()
    )
    duplicate_keys = store(key_counts.where("count > 1 OR NOT stays"), "duplicates")
    unique_docs = filter_by_keys(docs, duplicate_keys, "left_anti")
    repeated_keys = duplicate_keys.where("stays")
    if repeated_keys.isEmpty():
        return unique_docs
    repeated_docs = filter_by_keys(docs, repeated_keys, "left_semi").select(
        row_key().alias("row_key"), F.struct("*").alias("doc")
    )
    return unique_docs.union(repeated_docs.dropDuplicates(["row_key"]).select("doc.*"))
