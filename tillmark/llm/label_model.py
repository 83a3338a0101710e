"""A generative label model that estimates P(label = 1) from the votes of noisy labelling functions (LFs).

Each LF either fires or abstains. LFs are conditionally independent given the label, except for a forest of the
strongest correlations (after Chow and Liu, 1968), so redundant LFs count roughly once. The model is fitted by
expectation-maximisation using only the document count of each vote pattern.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

# Smoothing prior: the document pseudo-count for each label, and the LF firing rates on those documents.
_PRIOR_DOCUMENTS = 2.0
_PRIOR_FIRING_RATES = np.array([0.01, 0.2])

# Weaker dependencies are ignored because the label could equally explain them, and they would degrade its estimate.
_MIN_CORRELATION = 0.3

_MAX_ITERATIONS = 200


@dataclass(frozen=True)
class LabelModel:
    """`pairs[label, i, j, a, b]` is the expected number of documents on which LF i votes a and LF j votes b."""

    pairs: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        doc_counts: np.ndarray,
        known_labels: np.ndarray,
        initial_labels: np.ndarray,
    ) -> Self:
        """Fit the model to rows of 0/1 `votes`, their `doc_counts` and their `known_labels`, which are mostly NaN.

        `initial_labels` gives a starting estimate for unlabelled rows and determines which class is labelled 1.
        """
        indicators = np.stack([1 - votes, votes], axis=-1).astype(float)
        rates = np.column_stack([1 - _PRIOR_FIRING_RATES, _PRIOR_FIRING_RATES])
        pseudo_counts = (
            _PRIOR_DOCUMENTS * np.einsum("ya,yb->yab", rates, rates)[:, None, None]
        )
        probs = np.where(np.isnan(known_labels), initial_labels, known_labels)
        for _ in range(_MAX_ITERATIONS):
            weights = np.stack([1 - probs, probs]) * doc_counts
            model = cls(
                np.einsum(
                    "yn,nia,njb->yijab", weights, indicators, indicators, optimize=True
                )
                + pseudo_counts
            )
            prev_probs = probs
            probs = np.where(
                np.isnan(known_labels), model.posterior(votes), known_labels
            )
            if np.allclose(prev_probs, probs, atol=1e-5):
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of 0/1 votes."""
        label_counts = self.pairs[:, 0, 0].sum((1, 2))[:, None]
        marginals = (
            self.pairs[:, :, 0].sum(3)[:, np.arange(votes.shape[1]), votes]
            / label_counts[..., None]
        )
        joint = label_counts * marginals.prod(2)
        for i, j in self.dependencies:
            joint *= self.pairs[:, i, j, votes[:, i], votes[:, j]] / (
                label_counts * marginals[..., i] * marginals[..., j]
            )
        return joint[1] / joint.sum(0)

    @property
    def dependencies(self) -> list[tuple[int, int]]:
        """The LF pairs that are modelled jointly: a maximum spanning forest of the strong correlations."""
        abs_corr = np.triu(np.abs(self.correlations), 1)
        components, edges = np.arange(len(abs_corr)), []
        for i, j in sorted(
            np.argwhere(abs_corr >= _MIN_CORRELATION).tolist(),
            key=lambda pair: -abs_corr[*pair],
        ):
            if components[i] != components[j]:
                components[components == components[j]] = components[i]
                edges.append((i, j))
        return edges

    @property
    def accuracies(self) -> np.ndarray:
        """The estimated accuracy of each LF on the documents where it fires."""
        firing_counts = self.pairs[:, :, 0, 1].sum(2)
        return firing_counts[1] / firing_counts.sum(0)

    @property
    def correlations(self) -> np.ndarray:
        """The pairwise correlations between LF votes, controlling for the label."""
        expected = (
            self.pairs[..., 1, :].sum(3)
            * self.pairs[..., 1].sum(3)
            / self.pairs.sum((3, 4))
        )
        covariance = (self.pairs[..., 1, 1] - expected).sum(0)
        variance = (self.pairs.sum(4).prod(3) / self.pairs.sum((3, 4))).sum(0)
        return covariance / np.sqrt(variance * variance.T)
