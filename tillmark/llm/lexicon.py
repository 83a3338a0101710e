"""Lexicon term matching, and mining of new terms from labelled documents in any language.

A term is either a lowercase word or a stem such as `idiot*`, which matches every longer word with that prefix.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.llm.runtime import map_batches, text_chunks
from tillmark.llm.words import TextBuffer, build_byte_class_table, extend_rolling_hashes
from tillmark.session import create_local_df, store

STEM_BYTES = range(4, 9)

_LETTERS = build_byte_class_table(rb"[a-z0-9\x80-\xFF]")

# Of the documents that contain a candidate, at least this number and this fraction must be positive.
_MIN_SUPPORT = 3
_MIN_PRECISION = 0.5

# Minimum log-likelihood ratio that a term must add. Words rarely reach it by chance.
_MIN_EVIDENCE = 7.0

# Number of candidates collected to the driver per batch. It does not affect which terms are selected.
_FETCHED_AT_ONCE = 1_000


class _Vocabulary:
    """The distinct lowercase words of each text in a chunk."""

    def __init__(self, chunk: pa.Array):
        self._texts = TextBuffer.of(pc.utf8_lower(chunk))
        words = self._texts.words(_LETTERS)
        is_first = ~pd.Index(
            extend_rolling_hashes(words.hashes, words.owners.astype(np.uint64))
        ).duplicated()
        self.n_words = words.counts
        self.owners = words.owners[is_first]
        self._starts = words.starts[is_first]
        self._ends = words.ends[is_first]
        self._hashes = words.hashes[is_first]

    def forms(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each stem length (0 for whole words), the indices of the words longer than it, and their term hashes."""
        yield 0, np.arange(len(self._hashes)), self._hashes
        for length in STEM_BYTES:
            indices = np.flatnonzero(self._ends - self._starts > length)
            yield length, indices, ~self._texts.slices(
                self._starts[indices], self._starts[indices] + length
            ).hashes

    def signs(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield `forms` as features, deduplicated per text. A stem shared by several words adds a separate feature."""
        for length, word_indices, hashes in self.forms():
            codes, _ = pd.factorize(
                extend_rolling_hashes(
                    hashes, self.owners[word_indices].astype(np.uint64)
                )
            )
            first = np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1))
            repeated = first[np.bincount(codes) > 1]
            yield length, word_indices[np.append(first, repeated)], np.append(
                hashes[first], hashes[repeated] + 1
            )

    def spell(self, word: int, length: int) -> bytes:
        """Return the term for the word at index `word`: its stem of `length` bytes, or the whole word for length 0."""
        word_bytes = self._texts.data[self._starts[word] : self._ends[word]]
        return word_bytes[:length] + b"*" if length else word_bytes


def _hash_terms(terms: Sequence[bytes]) -> np.ndarray:
    term_buffer = TextBuffer.of(
        pa.array([term.removesuffix(b"*") for term in terms], pa.binary())
    )
    hashes = term_buffer.slices(
        term_buffer.offsets[:-1], term_buffer.offsets[1:]
    ).hashes
    return np.where([term.endswith(b"*") for term in terms], ~hashes, hashes)


class TermIndex:
    """An index for matching distinct terms in texts. Terms are numbered in input order."""

    def __init__(self, terms: Sequence[bytes]):
        self._hashes = pd.Index(_hash_terms(terms))

    def find(self, chunk: pa.Array) -> tuple[np.ndarray, pd.DataFrame]:
        """Return each text's word count, and a row of `text`, `word` and `term` indices per distinct word match."""
        vocabulary = _Vocabulary(chunk)
        matched_words = []
        matched_terms = []
        for _, word_indices, hashes in vocabulary.forms():
            term_indices = self._hashes.get_indexer(hashes)
            matched_words.append(word_indices[term_indices >= 0])
            matched_terms.append(term_indices[term_indices >= 0])
        word = np.concatenate(matched_words)
        matches = {
            "text": vocabulary.owners[word],
            "word": word,
            "term": np.concatenate(matched_terms),
        }
        return vocabulary.n_words, pd.DataFrame(matches)


def _count_features(sample: DataFrame) -> DataFrame:
    """Count the `positive` and total `documents` for each feature `hash`."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for chunk, batch in text_chunks(batches):
            vocabulary = _Vocabulary(chunk)
            is_positive = batch["label"].to_numpy() == 1
            for _, word_indices, hashes in vocabulary.signs():
                codes, uniques = pd.factorize(hashes)
                n_positive = np.bincount(
                    codes[is_positive[vocabulary.owners[word_indices]]],
                    minlength=len(uniques),
                )
                yield [uniques.view(np.int64), np.bincount(codes), n_positive]

    counts = map_batches(
        sample, count_batches, "hash long, documents long, positive long"
    )
    return counts.groupBy("hash").agg(
        F.sum("documents").alias("documents"), F.sum("positive").alias("positive")
    )


def _score_features(
    true_positives: np.ndarray, false_positives: np.ndarray, prior: float
) -> np.ndarray:
    """Score each feature as its log-likelihood ratio (LLR) times its precision, or 0 if the LLR is too low.

    Reducing the true positives never increases the score.
    """
    precision = np.clip(
        true_positives / np.maximum(true_positives + false_positives, 1),
        prior,
        1 - 1e-9,
    )
    llr = true_positives * np.log(precision / prior) + false_positives * (
        np.log1p(-precision) - math.log1p(-prior)
    )
    return np.where(llr >= _MIN_EVIDENCE, llr * precision, 0.0)


def _top_candidates(candidates: DataFrame, prior: float) -> pd.DataFrame:
    """Collect the next batch of candidates whose `hits` give the highest score (`merit`), in tie-breaking order."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            yield [
                *batch.columns,
                _score_features(
                    batch["hits"].to_numpy(), batch["false_alarms"].to_numpy(), prior
                ),
            ]

    counts = candidates.selectExpr(
        "hash", "positive", "hits", "documents - positive AS false_alarms"
    )
    scored = map_batches(
        counts,
        score_batches,
        "hash long, positive long, hits long, false_alarms long, merit double",
    )
    top_k = (
        scored.where("merit > 0")
        .orderBy(F.desc("merit"), F.desc("positive"), "hash")
        .limit(_FETCHED_AT_ONCE)
    )
    return (
        top_k.toArrow()
        .sort_by([("positive", "descending"), ("hash", "ascending")])
        .to_pandas()
    )


def _fetch_postings(positives: DataFrame, candidates: pd.DataFrame) -> pa.Table:
    """Collect each candidate's `term` and its posting list of positive `documents`, in candidate order."""
    candidate_hashes = pd.Index(candidates["hash"].to_numpy().view(np.uint64))

    def extract_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for chunk, batch in text_chunks(batches):
            vocabulary = _Vocabulary(chunk)
            for length, word_indices, hashes in vocabulary.signs():
                term_indices = candidate_hashes.get_indexer(hashes)
                word_indices, term_indices = (
                    word_indices[term_indices >= 0],
                    term_indices[term_indices >= 0],
                )
                terms = [vocabulary.spell(word, length) for word in word_indices]
                yield [
                    batch["document"].take(vocabulary.owners[word_indices]),
                    term_indices,
                    terms,
                ]

    by_term = map_batches(
        positives, extract_postings, "document long, number long, term binary"
    ).groupBy("number", "term")
    return (
        by_term.agg(F.collect_list("document").alias("documents"))
        .toArrow()
        .sort_by("number")
    )


def _select_terms(
    candidates: pd.DataFrame, postings: pa.Table, prior: float
) -> Iterator[tuple[bytes, list[int]]]:
    """Greedily yield the best term and the documents it newly covers, until an uncollected candidate may be better.

    Scores never increase, so no uncollected candidate can outrank the initial score of the worst one in this batch.
    """
    feature_indices = pc.list_parent_indices(
        postings["documents"].combine_chunks()
    ).to_numpy()
    doc_hashes = pc.list_flatten(postings["documents"]).to_numpy()
    cutoff = min((score, -index) for index, score in enumerate(candidates["merit"]))
    scores = candidates["merit"].to_numpy()
    false_positives = candidates["false_alarms"].to_numpy()
    while (scores[best_index := np.argmax(scores)], -best_index) >= cutoff:
        covered_hashes = doc_hashes[feature_indices == best_index]
        yield postings["term"][best_index].as_py(), covered_hashes.tolist()
        is_uncovered = ~np.isin(doc_hashes, covered_hashes)
        feature_indices = feature_indices[is_uncovered]
        doc_hashes = doc_hashes[is_uncovered]
        scores = _score_features(
            np.bincount(feature_indices, minlength=len(candidates)),
            false_positives,
            prior,
        )


def mine_terms(sample: DataFrame) -> dict[bytes, float]:
    """Mine terms that predict label 1 from a bounded sample of `text` and `label`, with their single-match precision.

    The precision is reported as 0 when it is low and only multiple matches are predictive. Terms are selected greedily,
    using the evidence from positive documents that no earlier term covers. Rare words in a heavily duplicated text look
    as predictive as true indicators, but add nothing once those have been selected.

    Each selected term is the best of all candidates. Candidates stay distributed and are re-ranked against the
    uncovered documents whenever the collected batch may no longer contain the best one, until none has enough evidence.
    """
    n_docs, n_positive = sample.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if not 0 < n_positive < n_docs:
        return {}
    spark = sample.sparkSession
    prior = n_positive / n_docs
    is_candidate = F.col("positive") >= F.greatest(
        F.lit(_MIN_SUPPORT), _MIN_PRECISION * F.col("documents")
    )
    candidates = store(_count_features(sample).where(is_candidate), "candidate-terms")
    positives = sample.where("label = 1").select(
        F.xxhash64("text").alias("document"), "text", "label"
    )

    selected_terms, covered_hashes = [], []
    uncovered_docs = positives
    counts = candidates.withColumn("hits", F.col("positive"))
    while not (top_candidates := _top_candidates(counts, prior)).empty:
        for term, doc_hashes in _select_terms(
            top_candidates, _fetch_postings(uncovered_docs, top_candidates), prior
        ):
            selected_terms.append(term)
            covered_hashes += doc_hashes
        covered_docs = create_local_df(spark, zip(covered_hashes), "document long")
        uncovered_docs = positives.join(
            F.broadcast(covered_docs), "document", "left_anti"
        )
        counts = candidates.join(
            _count_features(uncovered_docs).selectExpr("hash", "positive AS hits"),
            "hash",
        )
    if not selected_terms:
        return {}

    term_hashes = _hash_terms(selected_terms).view(np.int64).tolist()
    single_match_counts = candidates.where(F.col("hash").isin(term_hashes))
    precisions = dict(
        single_match_counts.selectExpr("hash", "positive / documents").collect()
    )
    return {
        term: precisions.get(term_hash, 0.0)
        for term, term_hash in zip(selected_terms, term_hashes, strict=True)
    }
