"""A generative model of labeling function (LF) votes given a document's latent class.

Given the class, each LF depends on at most one other LF. These dependencies form the tree that
maximizes conditional mutual information (Chow-Liu), so correlated LFs aren't double-counted as
independent evidence. Expectation maximization fits the tree and its probabilities to vote pattern
counts. Patterns with a known label stay fixed to that label.

A small sample can't distinguish correct agreement from correlated errors, so a prior treats LFs as
independent until there is enough data to outweigh it.
"""

from dataclasses import dataclass

import numpy as np

_SMOOTHING = 0.25
_ROUNDS = 30
# Strength of the independence prior, as a pseudo-count of documents.
_INDEPENDENCE_PRIOR = 50


@dataclass(frozen=True)
class LabelModel:
    """A tree-structured label model over binary labeling functions.

    `joint[y, j, k, a, b]` counts documents of class y where LF j votes a and LF k votes b.
    LF `j` depends on LF `parents[j]`, or on no other LF if `parents[j] == j`.
    """

    joint: np.ndarray
    parents: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, labels: np.ndarray, counts: np.ndarray
    ) -> "LabelModel":
        """Fit the model to rows of 0/1 `votes` weighted by `counts`. Unknown `labels` are NaN."""
        probs = 1 - 0.3 ** votes.sum(axis=1)
        for _ in range(_ROUNDS):
            soft_labels = np.where(np.isnan(labels), probs, labels)
            model = cls._of(votes, counts * np.array([1 - soft_labels, soft_labels]))
            probs = model.posterior(votes)
        return model

    @classmethod
    def _of(cls, votes: np.ndarray, weights: np.ndarray) -> "LabelModel":
        num_lfs = votes.shape[1]
        one_hot = np.hstack([1 - votes, votes])
        observed = np.array([(one_hot.T * weight) @ one_hot for weight in weights])
        observed = observed.reshape(2, 2, num_lfs, 2, num_lfs).transpose(0, 2, 4, 1, 3)
        joint = observed + _SMOOTHING
        expected = joint.sum(4, keepdims=True) * joint.sum(3, keepdims=True)
        expected /= joint.sum((3, 4), keepdims=True)
        return cls(
            joint,
            _maximum_spanning_tree(
                (observed * np.log(joint / expected)).sum((0, 3, 4))
            ),
        )

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of class 1 for each row of votes."""
        log_joint = np.log(self.joint[:, 0, 0].sum((1, 2)))[:, None] + np.zeros(
            len(votes)
        )
        rates = self.firing_rates
        for lf, parent in enumerate(self.parents):
            marginal = np.column_stack([1 - rates[:, lf], rates[:, lf]])[..., None]
            counts = (
                self.joint[:, lf, parent] * (lf != parent)
                + _INDEPENDENCE_PRIOR * marginal
            )
            conditional = counts / counts.sum(1, keepdims=True)
            log_joint += np.log(conditional[:, votes[:, lf], votes[:, parent]])
        return np.exp(log_joint[1] - np.logaddexp(*log_joint))

    @property
    def firing_rates(self) -> np.ndarray:
        """The probability that each LF votes 1 given class 0 (row 0) and class 1 (row 1)."""
        counts = self.joint[:, :, 0].sum(3)
        return counts[:, :, 1] / counts.sum(2)

    @property
    def accuracies(self) -> np.ndarray:
        """The precision of each LF: the probability of class 1 given that it votes 1."""
        positive_votes = self.joint[:, :, 0, 1].sum(2)
        return positive_votes[1] / positive_votes.sum(0)

    @property
    def correlations(self) -> np.ndarray:
        """The within-class correlation matrix of the LFs."""
        class_counts = self.joint[:, 0, 0].sum((1, 2))
        rates = self.firing_rates
        covariance = self.joint[..., 1, 1].sum(0) - (rates.T * class_counts) @ rates
        std_devs = np.sqrt(class_counts @ (rates * (1 - rates)))
        return covariance / np.outer(std_devs, std_devs)


def _maximum_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in a maximum spanning tree rooted at 0, using Prim's algorithm."""
    parents = np.zeros(len(weights), np.int64)
    in_tree = np.arange(len(weights)) == 0
    while not in_tree.all():
        cut_weights = np.where(in_tree[:, None] & ~in_tree, weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents
