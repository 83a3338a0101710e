"""Toxicity scoring with weak supervision (after Ratner et al., 2016).

1. Lexicon and regex labeling functions vote on every document. Lexicons are built in or mined from the known labels.
2. A generative label model learns the functions' accuracies and correlations from the votes on the whole corpus.
3. A logistic regression trained on the label model's posteriors produces the scores.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.llm.label_model import LabelModel
from tillmark.llm.labels import consistent_labels, sample_labelled_documents
from tillmark.llm.lexicon import TermIndex, mine_terms
from tillmark.llm.runtime import select_id_and_text, map_texts
from tillmark.llm.words import to_list_array, concat_ranges
from tillmark.session import store

# Common abusive English terms by category. A trailing asterisk marks a stem.
SEED_LEXICONS = {
    "insults": "bastard clown cretin dumb fool idiot idiot* imbecile jerk loser moron moron* scum scumbag stupid",
    "contempt": "despicable disgusting filth garbage pathetic repulsive trash useless vermin vile worthless",
    "profanity": "asshole assholes bitch bitch* bullshit crap dickhead fuck fuck* piss shit shitty",
    "threats": "kill lynch murder slaughter stab strangle torture",
}

# Patterns associated with abusive language, in RE2 syntax.
PATTERNS = {
    "personal_attack": r"(?i)you(?:'re| are) (?:such an?|so|nothing but|a piece of|the worst)\b",
    "dismissal": r"(?i)shut up|go to hell|drop dead|go die|kill yourself|i hate you|nobody (?:likes|wants) you",
    "masked_profanity": r"(?i)f[*#@]{1,2}c?k|sh[*#!1]t\b|b[*#!1]tch|a[*$]{2}hole",
    "shouting": r"(?:[A-Z]{3,}!* ){4}",
}

_HIGH_PRECISION = 0.9
_HIT_COUNT_THRESHOLDS = {"two_hits": 2, "three_hits": 3, "many_hits": 6}
_DENSE_WORDS_PER_HIT = 100

# Each term has this many binary count features: at least one matching word, at least two, and so on.
_TERM_LEVELS = 4
_ITERATIONS = 400
_L2_PENALTY = 0.5


class LabelingFunctions:
    """All labeling functions (LFs): one per lexicon, several on the count of distinct matched words, one per regex."""

    def __init__(self, mined_terms: Mapping[bytes, float]):
        lexicons = {
            name: set(terms.encode().split()) for name, terms in SEED_LEXICONS.items()
        }
        lexicons["mined_sure"] = {
            term
            for term, precision in mined_terms.items()
            if precision >= _HIGH_PRECISION
        }
        lexicons["mined_likely"] = mined_terms.keys() - lexicons["mined_sure"]
        self.names = [*lexicons, *_HIT_COUNT_THRESHOLDS, "dense_hits", *PATTERNS]
        self.terms = sorted(set().union(*lexicons.values()))
        self._index = TermIndex(self.terms)
        self._listed = np.array(
            [[term in lexicon for lexicon in lexicons.values()] for term in self.terms]
        )

    def read(self, chunk: pa.Array) -> list:
        """Return each text's vote bitmask, word count and active term feature indices."""
        n_words, matches = self._index.find(chunk)
        text_ids = matches["text"].to_numpy()
        term_ids = matches["term"].to_numpy()
        lexicon_votes = np.zeros((len(chunk), self._listed.shape[1]), bool)
        np.logical_or.at(lexicon_votes, text_ids, self._listed[term_ids])
        hits = np.bincount(
            text_ids[~matches["word"].duplicated()], minlength=len(chunk)
        )
        count_votes = [
            *(hits >= min_hits for min_hits in _HIT_COUNT_THRESHOLDS.values()),
            hits * _DENSE_WORDS_PER_HIT > n_words,
        ]
        pattern_votes = [
            np.asarray(pc.match_substring_regex(chunk, pattern))
            for pattern in PATTERNS.values()
        ]
        votes = np.column_stack([lexicon_votes, *count_votes, *pattern_votes]) @ (
            1 << np.arange(len(self.names))
        )

        pairs, counts = np.unique(
            text_ids * len(self.terms) + term_ids, return_counts=True
        )
        flat_indices = concat_ranges(
            pairs * _TERM_LEVELS, np.minimum(counts, _TERM_LEVELS)
        )
        text_ids, feature_ids = np.divmod(flat_indices, len(self.terms) * _TERM_LEVELS)
        return [
            votes,
            n_words,
            to_list_array(
                feature_ids, np.searchsorted(text_ids, np.arange(len(chunk) + 1))
            ),
        ]

    def unpack(self, votes: np.ndarray) -> np.ndarray:
        """Unpack vote bitmasks into one binary column per labeling function."""
        return np.asarray(votes)[:, None] >> np.arange(len(self.names)) & 1


class _DesignMatrix:
    """Classifier features for a batch of texts: intercept, log length, votes and sparse term count features."""

    def __init__(
        self,
        lfs: LabelingFunctions,
        votes: np.ndarray,
        n_words: np.ndarray,
        terms: pa.ListArray,
    ):
        log_length = np.log1p(n_words) - np.log1p(_DENSE_WORDS_PER_HIT)
        self._dense = np.column_stack(
            [np.ones(len(terms)), log_length, lfs.unpack(votes)]
        )
        self._rows = pc.list_parent_indices(terms).to_numpy()
        self._terms = terms.flatten().to_numpy()
        self._term_count = len(lfs.terms) * _TERM_LEVELS
        self.width = self._term_count + self._dense.shape[1]

    def chances(self, weights: np.ndarray) -> np.ndarray:
        term_logits = np.bincount(self._rows, weights[self._terms], len(self._dense))
        return 0.5 + 0.5 * np.tanh(
            (term_logits + self._dense @ weights[self._term_count :]) / 2
        )

    def fit(self, targets: np.ndarray) -> np.ndarray:
        """Return the weights that minimize L2-regularized log loss against soft targets, using Adagrad."""
        weights = np.zeros(self.width)
        grad_sq_sum = np.full(self.width, 1e-12)
        for _ in range(_ITERATIONS):
            errors = self.chances(weights) - targets
            term_gradient = np.bincount(
                self._terms, errors[self._rows], self._term_count
            )
            gradient = (
                np.concatenate([term_gradient, errors @ self._dense])
                + _L2_PENALTY * weights
            )
            grad_sq_sum += gradient**2
            weights -= gradient / np.sqrt(grad_sq_sum)
        return weights


@dataclass(frozen=True)
class ToxicityModel:
    """The labeling functions, the fitted label model and the linear classifier's weights."""

    voters: LabelingFunctions
    label_model: LabelModel
    weights: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and `score`, the probability that the full text is toxic, for every row without a shuffle.

        Null or empty text is scored like any text on which no labeling function fires. Null and duplicate IDs pass
        through.
        """

        def predict_proba(chunk: pa.Array) -> list[np.ndarray]:
            return [
                _DesignMatrix(self.voters, *self.voters.read(chunk)).chances(
                    self.weights
                )
            ]

        return map_texts(select_id_and_text(docs), predict_proba, "score double")


def _extract_labels(table: pa.Table) -> np.ndarray:
    return table["label"].cast(pa.float64()).fill_null(np.nan).to_numpy()


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 20_000,
    max_weakly_labelled: int = 100_000,
) -> ToxicityModel:
    """Train a toxicity model on a corpus where some documents may have a 0/1 `label` in `labels`.

    Lexicons are mined from up to `max_labelled` labelled documents, and the classifier is fitted on up to
    `max_weakly_labelled` documents with posterior labels. The label model is fitted on the votes of all documents,
    aggregated to one count per vote pattern and known label. Null and conflicting labels are treated as unknown. With
    no labels, only the built-in labeling functions are used; with no documents, every score is 0.5.
    """
    lfs = LabelingFunctions(
        mine_terms(sample_labelled_documents(docs, labels, max_labelled))
    )
    with_sample_key = select_id_and_text(docs).withColumn(
        "draw", F.xxhash64("text", "doc_id")
    )
    features = map_texts(
        with_sample_key, lfs.read, "votes long, n_words long, terms array<long>"
    )
    doc_votes = store(
        features.join(
            store(consistent_labels(labels), "labels"), "doc_id", "left"
        ).drop("doc_id"),
        "votes",
    )

    vote_patterns = doc_votes.groupBy("votes", "label").count().toArrow()
    vote_patterns = vote_patterns.sort_by(
        [("votes", "ascending"), ("label", "ascending")]
    )
    votes = lfs.unpack(vote_patterns["votes"])
    initial_guess = votes[:, lfs.names.index("two_hits")]
    label_model = LabelModel.fit(
        votes,
        vote_patterns["count"].to_numpy(),
        _extract_labels(vote_patterns),
        initial_guess,
    )

    sample = doc_votes.orderBy("draw").limit(max_weakly_labelled).toArrow()
    known_labels = _extract_labels(sample)
    posteriors = np.where(
        np.isnan(known_labels),
        label_model.posterior(lfs.unpack(sample["votes"])),
        known_labels,
    )
    design = _DesignMatrix(
        lfs,
        sample["votes"].to_numpy(),
        sample["n_words"].to_numpy(),
        sample["terms"].combine_chunks(),
    )
    return ToxicityModel(lfs, label_model, design.fit(posteriors))
